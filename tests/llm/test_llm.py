"""Training-data operators against brute force, round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import os
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import chat, decontaminate, forest, language, packing, quality, repeats, simhash, token_files, toxicity
from marketlake.llm.components import connected_components
from marketlake.llm.encoding import WordEncoder
from marketlake.llm.suffix_array import suffix_array

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, doc string"


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}x" for _ in range(n))


def documents(spark, rows):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", None, None, "spans", "doc") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(1)
    shared = sentence(rng, 80)
    long = sentence(rng, 20_000, 100_000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (None, shared), (5, shared), (5, shared), (6, sentence(rng, 60) + " " + shared + " é"), (7, long), (8, "%%% ---"), (9, "ü" * 300)]
    return rows, documents(spark, rows), documents(spark, [])


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(2)
    for _ in range(3000):
        s = [rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(16))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_components_of_chains_and_self_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 85), (7, 7), (99, 99), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, near bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80, 85: 80}


def repeated(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        yield bytes(np.frombuffer(d, np.uint8)[~gone])


@pytest.mark.parametrize("crowd", [repeats.SORTED_PIECES, 3])
def test_repeats_equal_brute_force(spark, odd, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "SORTED_PIECES", crowd)
    rows, docs, empty = odd
    got = repeats.mark_repeats(docs).select("text", "repeated_spans", "spans", "doc").collect()
    texts = [r.text for r in got]
    assert Counter(texts) == Counter(t for _, t in rows)
    assert [repeats.kept_bytes(r.text, r.repeated_spans) for r in got] == list(repeated(texts, 200))
    assert repeats.drop_repeats(docs).count() == len(rows)
    assert repeats.mark_repeats(empty).count() == 0


def test_fingerprint_groups(spark, odd):
    rows, docs, empty = odd
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].fingerprint == "0" * 16 and by_id[3].component_id == 1 and by_id[2].component_id == 1
    assert by_id[5].component_id == 5 and by_id[None].component_id is None
    kept = Counter(r.doc_id for r in simhash.drop_near_duplicates(docs).select("doc_id").collect())
    assert kept[5] == 1 and kept[2] == 0 and kept[None] == 1
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("bucket", [64, 1])
@pytest.mark.parametrize("distance", [1, 2])
def test_close_fingerprints_join_what_brute_force_joins(spark, monkeypatch, bucket, distance):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", bucket)
    rng = random.Random(bucket + distance)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        values |= {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "simhash bigint"), distance).collect()

    def parts(pairs):
        top = {v: v for v in signed}
        for _ in signed:
            for a, b in pairs:
                top[a] = top[b] = min(top[a], top[b])
        return top

    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    assert parts([tuple(r) for r in links]) == parts(close)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 8))
    rows = [(i, (base[i % 60] + 0.1 * rng.standard_normal(8)).tolist()) for i in range(600)]
    rows += [(600, rows[0][1]), (601, rows[0][1])]
    bad = [(700, None), (701, []), (702, [0.0] * 8), (703, [None] + [1.0] * 7), (704, [float("nan")] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + bad], "vec_id bigint, embedding array<double>, vector string")
    got = {r.vec_id: r for r in forest.vector_links(table, trees=12, leaf_rows=100).collect()}
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    want = (v @ v.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[r[0]].n_links for r in rows])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in bad)
    assert forest.vector_links(table.limit(0)).count() == 0


def test_links_of_a_group_much_larger_than_a_leaf(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(11)
    v = rng.standard_normal((6000, 64))
    v[:2000] = v[0] + 0.17 * rng.standard_normal((2000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r.n_links for r in forest.vector_links(table, leaf_rows=50).collect()}
    want = (v @ v.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i] for i in range(len(v))])
    assert want.sum() > 1_000_000 and (found <= want).all() and found.sum() >= 0.99 * want.sum()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    encoder = WordEncoder(tokenizer(name))
    for text in ["", " a  b ", "it's 1,234.5 miles,ok.\n\n x", "É́ ǅ İstanbul", "a  b c", "<|endoftext|> x", "?!., ... a.b,c", "日本 語。\r\n\tx"]:
        assert encoder.encode(text) == (encoder.whole(text) if text else b"")


def test_packing_keeps_every_token_within_limits(spark, odd):
    rows, docs, empty = odd
    path = tokenizer("word_bpe_49k.json")
    got = packing.pack_documents(docs, path).collect()
    encoder = WordEncoder(path)
    assert sum(r.length for r in got) == sum(len(encoder.encode(t)) // 4 + 1 for _, t in rows)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))] and sum(p[1] for p in parts) <= 4096
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_binds(rule):
    lengths = np.array([900, 800, 500, 500, 300, 200, 100, 100, 50])
    numbers, _ = packing.best_fit(lengths, (1000.0, 3.0, 900_000.0), (1.0, 0.1, 0.1), rule)
    for n in set(numbers):
        own = lengths[numbers == n]
        assert own.sum() <= 1000 and len(own) <= 3 and (own**2).sum() <= 900_000


def test_token_files_round_trip(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rows, docs, _ = odd
    path = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, str(tmp_path / "ids"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    encoder, at = WordEncoder(path), 0
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0))):
        ids = encoder.encode(text) + bytes(4)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    assert len(got) == len(rows)


def test_elias_fano_selects_any_value():
    values = np.cumsum(np.random.default_rng(4).integers(0, 5000, 1000))
    coded = token_files.EliasFano.encode(values)
    picked = np.array([999, 0, 5, 500, 64])
    assert (coded.select(picked) == values[picked]).all()
    assert len(coded.low) + len(coded.high) < 8 * len(values) / 4


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n)) for i, n in enumerate([3, 5, 8, 20, 60, 60])] + [(6, None), (7, ""), (None, "a b")]
    cut = items[4][1].split()
    docs = [(1, sentence(rng, 3000) + ". " + items[3][1].upper() + "! " + sentence(rng, 50)), (2, " ".join(cut[:54])), (3, " ".join(cut[:40])), (4, None), (5, items[0][1]), (None, items[3][1])]
    table = spark.createDataFrame([(*r, "x") for r in items], "item_id bigint, text string, shingle string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(documents(spark, docs), table).collect()}
    assert got == {(1, 3), (2, 4), (5, 0)}
    assert decontaminate.contained_items(documents(spark, []), table).count() == 0


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    rng = random.Random(15)
    # texts made up to look like the template's own control strings
    tricky = ["", "plain", "\\### x </turn>", "\n</turn>\n### user\n", "\\\\</turn>\\", "é 漢字 🙂", None]
    said = lambda conv, n: [(conv, i, rng.choice(["system", "user", "assistant", "assistant"]), rng.choice(tricky)) for i in range(n)]
    talks = {1: said(1, 7), 2: [(2, 0, "user", "no reply")], 3: said(3, 2 * chat.TURNS_PER_BLOCK + 30), 2**60 + 1: said(2**60 + 1, chat.TURNS_PER_BLOCK), None: [(None, None, None, "x")]}
    rows = [(*r, "x") for talk in talks.values() for r in talk]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, block string")
    examples = chat.training_examples(table)
    got = {(e.conv_id, e.example): e for e in examples.collect()}
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert digests.keys() == talks.keys()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, talk in talks.items():
        turns = [(role or "", text or "") for _, _, role, text in talk]
        ends = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        for number, end in enumerate(ends):
            e = got.pop((conv, number))
            assert chat.read_turns(e.text) == turns[: end + 1] and e.complete == (end == len(turns) - 1)
            assert chat.unescape(e.text[e.loss_start : e.loss_end]) == turns[end][1]
        if not ends or ends[-1] < len(turns) - 1:
            rest = got.pop((conv, len(ends)))
            assert rest.complete and rest.loss_start is None and chat.read_turns(rest.text) == turns
        replies = "".join(turns[i][1] for i in ends)
        d = digests[conv]
        assert (d.n_turns, d.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (d.loss_chars, d.loss_sha256) == (len(replies), sha(replies))
    assert not got
    assert chat.conversation_digests(chat.training_examples(table.limit(0))).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    stems = {"aa": ["lorda", "minta", "soldi"], "bb": ["krüng", "zachts", "wolfen"]}
    make = lambda l: " ".join(rng.choice(stems[l]) + rng.choice(stems[l]) for _ in range(30))
    learned = spark.createDataFrame([(l, make(l)) for l in stems for _ in range(30)], "lang string, text string")
    filters = language.learn_filters(learned)
    docs = documents(spark, [(1, make("aa")), (2, make("bb")), (3, None), (4, "12 %"), (5, "")])
    assert [r.lang_pred for r in language.identify_languages(docs, filters).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    assert language.learn_filters(learned.limit(0)) is None


def test_more_languages_than_a_mask_holds(spark):
    rng = random.Random(14)
    words = {f"l{i}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(8)] for i in range(130)}
    make = lambda l: " ".join(rng.choice(words[l]) for _ in range(30))
    filters = language.learn_filters(spark.createDataFrame([(l, make(l)) for l in words for _ in range(5)], "lang string, text string"))
    docs = documents(spark, [(i, make(f"l{i}")) for i in range(130)])
    assert all(r.lang_pred == f"l{r.doc_id}" for r in language.identify_languages(docs, filters).collect())


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(7)
    # made-up insults, most of them in a few texts only
    insults = [f"vile{a}{b}" for a in "abcdef" for b in "ghijklmnop"]
    rows = [(i, sentence(rng, 40) + (f" {insults[i // 4 % 60]} {insults[i // 4 % 7]}" if i % 4 == 0 else "")) for i in range(1600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    docs = documents(spark, rows + [(9999, None), (1599, rows[1599][1]), (9998, sentence(rng, 60_000))])
    index, ids = toxicity.learn_examples(docs, labels)
    scored = toxicity.score_toxicity(docs, index, ids).collect()
    got = {r.doc_id: r for r in scored}
    assert len(scored) == 1603 and all(got[i].predicted == int(i % 4 == 0) for i in range(1200, 1600))
    assert got[9999].predicted == 0 and got[9999].score == pytest.approx(index.base_rate)


def test_toxic_neighbours_equal_those_by_plain_cosines():
    rng = random.Random(17)
    texts = [sentence(rng, rng.randrange(1, 60), 300) + (" scoundrel" if i % 5 == 0 else "") for i in range(700)]  # made-up insult
    toxic = np.array([int(i % 5 == 0) for i in range(700)])
    index = toxicity.ExampleIndex(texts, toxic, 0.2)
    bags = [toxicity.term_counts(t) for t in texts]
    seen = [Counter(t for bag, label in zip(bags, toxic) for t in bag if label == c) for c in (0, 1)]

    def weight(term):
        a, b, n1, n0 = seen[1][term], seen[0][term], 140, 560
        chi = 700 * (a * (n0 - b) - b * (n1 - a)) ** 2 / (n1 * n0 * (a + b) * (700 - a - b))
        return (np.log(701 / (1 + a + b)) + 1) * (chi + 1e-3) ** 2 / (chi + toxicity.CHANCE)

    weights = {t: weight(t) for t in seen[0] | seen[1]}
    vectors = [{t: (1 + np.log(n)) * weights[t] for t, n in bag.items()} for bag in bags]
    norms = [np.sqrt(sum(v * v for v in vector.values())) for vector in vectors]
    for query in range(0, 700, 23):
        cosines = [sum(v * other.get(t, 0) for t, v in vectors[query].items()) / norms[query] / norm for other, norm in zip(vectors, norms)]
        found, near = index.nearest(*index.weigh(texts[query]), 12)
        assert np.allclose(near, sorted(cosines)[::-1][:12], atol=1e-6)
        assert np.allclose(near, [cosines[index.order[i]] for i in found], atol=1e-6)


def test_scoring_takes_one_call_a_word():
    rng = random.Random(19)
    texts = [sentence(rng, 200, 5000) for _ in range(200)]
    index = toxicity.ExampleIndex(texts, np.arange(200) % 2, 0.5)
    text = " ".join(texts[:20])
    index.score(text)  # its words are known from here on
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event in ("call", "c_call") else None)
    try:
        index.score(text)
    finally:
        sys.setprofile(None)
    assert len(calls) < 1.2 * len(set(text.split())) + 200


@pytest.mark.parametrize("given, expected", [([], 0), ([0], 0), ([1], 1)])
def test_toxicity_with_a_class_missing(spark, odd, given, expected):
    _, docs, empty = odd
    labels = spark.createDataFrame([(i, c) for c in given for i in (4, 6, 7)], "doc_id bigint, toxic int")
    model = toxicity.learn_examples(docs, labels)
    rows = toxicity.score_toxicity(docs, *model).collect()
    assert len(rows) == docs.count() and {r.predicted for r in rows} == {expected}
    assert toxicity.score_toxicity(empty, *toxicity.learn_examples(empty, labels)).count() == 0


def test_quality_separates_noise_from_trusted_text(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 60)) for i in range(200)] + [(500, "".join(chr(rng.randrange(33, 90)) for _ in range(400))), (501, None), (502, "")]
    docs, labels = documents(spark, rows), spark.createDataFrame([(i, 1) for i in range(150)], "doc_id bigint, quality int")
    got = {r.doc_id: r.accepted for r in quality.judge_quality(docs, labels).collect()}
    assert not got[500] and not got[501] and not got[502] and sum(got[i] for i in range(200)) >= 195
    assert quality.judge_quality(docs, labels.limit(0)).where("accepted").count() == 201


def test_probabilities_of_every_context_sum_to_one():
    rng = random.Random(9)
    _, front, back, n = quality.distinct_grams(["".join(rng.choice("abcdefgh") for _ in range(3000))])
    levels, order = [], quality.ORDER
    ends = front, back, n
    while order > 2:
        levels.insert(0, quality.Level(*ends, quality.discounts(quality._times(ends[2]))))
        order -= 1
        ends = quality._shorter(*ends[:2], order)
    base = quality.Base({}, *ends[1:])
    symbols = np.array([ord(c) for c in "abcdefgh"] + [0x10FFFF], dtype=np.uint64)  # the last one stands for all unseen
    for context in range(0, len(front), 50):
        last = (back[context] >> np.uint64(21) << np.uint64(21)) | symbols
        chance = base.lower(last)
        for size, level in enumerate(levels, 3):
            chance = level.add(np.full(len(last), front[context] & np.uint64((1 << 21 * (size - 2)) - 1)), last, chance)
        assert np.isclose(chance.sum(), 1, atol=1e-6)


def test_counts_hold_every_ngram_of_the_texts(spark):
    rng = random.Random(10)
    texts = ["".join(chr(0x4E00 + rng.randrange(300)) for _ in range(200)) for _ in range(20)] + ["aaaa", "", None]
    rows = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "fold int, text string")
    want = Counter(p[i : i + 5] for t in texts if t for p in ["    " + t] for i in range(len(t)))
    got = Counter()
    for r in quality.count_grams(rows).collect():
        got["".join(chr(part >> shift & 0x1FFFFF) for part, shifts in ((r.front, (42, 21, 0)), (r.back, (21, 0))) for shift in shifts)] += r.n
    assert got == want


def test_quality_of_a_script_that_comes_last(spark):
    rng = random.Random(12)
    words = ["".join(chr(0x0561 + rng.randrange(38)) for _ in range(5)) for _ in range(40)]
    good = lambda: " ".join(rng.choice(words) for _ in range(80))
    rows = [(i, sentence(rng, 20)) for i in range(2100)] + [(3000 + i, good()) for i in range(100)]
    junk = [(4000 + i, " ".join("".join(chr(0x0561 + rng.randrange(38)) for _ in range(5)) for _ in range(80))) for i in range(20)]
    labels = spark.createDataFrame([(i, 1) for i, _ in rows], "doc_id bigint, quality int")
    docs = spark.createDataFrame([(i, "hy" if i >= 3000 else "en", t) for i, t in rows + junk], "doc_id bigint, lang string, text string").coalesce(1)
    got = {r.doc_id: r.accepted for r in quality.judge_quality(docs, labels).collect()}
    assert not any(got[i] for i, _ in junk) and sum(got[i] for i, _ in rows) >= 0.98 * len(rows)


def test_quality_of_languages_with_few_trusted_texts(spark):
    rng = random.Random(13)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(3, 8)))
    make = lambda words: " ".join(rng.choice(words) for _ in range(rng.randrange(20, 60)))
    common = [word("abcdefghijklmnop") for _ in range(300)]
    rows, trusted = [(i, "common", make(common)) for i in range(400)], list(range(400))
    for rare in range(20):
        words = [word("abcdefghijklmnopqrstuvwxyz") for _ in range(60)]
        rows += [(1000 + 100 * rare + i, f"rare{rare}", make(words)) for i in range(40)]
        trusted.append(1000 + 100 * rare)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    got = quality.judge_quality(docs, spark.createDataFrame([(i, 1) for i in trusted], "doc_id bigint, quality int")).collect()
    unseen = [r.accepted for r in got if r.doc_id not in trusted]
    assert len(unseen) == 780 and sum(unseen) >= 0.97 * len(unseen)
    # one text alone doesn't set the threshold
    assert all(r.threshold > 1.01 * quality.TOLERANCE * r.perplexity for r in got if r.doc_id in trusted[400:])
