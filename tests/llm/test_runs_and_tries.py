"""Periodic runs, the conversation trie and URL rules against brute force, on rows made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from marketlake.llm.decontaminate import contained_items
from marketlake.llm.periodic import find_periodic_runs, run_digests
from marketlake.llm.prefix_trie import build_trie, running_sums, with_end_digests
from marketlake.llm.url_rules import judge_urls, match_rules, mine_rules, url_tokens, with_host_and_path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def all_runs(words):
    """Start, length and smallest period of every stretch that repeats four times, by comparing at each lag."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            stop = at
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            stretch = words[at : at + length]
            if length >= max(6, 4 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                found.append((at, length, period))
            at = max(stop, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_text(rng):
    words = []
    while rng.random() < 0.8:
        part = [f"é{rng.randrange(rng.choice([1, 2, 9]))}" for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))]
        words += part * rng.choice([1, 2, 4, 5]) + part[: rng.randrange(len(part) + 1)]
    return rng.choice([" ", "\n\t"]).join(words)


def test_runs_and_digests_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \x0b\f ", "a", "a\u00a0a a a a a a a", " ".join(["x"] * 70_000)] + [repeating_text(rng) for _ in range(300)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id bigint, text string, start int, runs string")
    found = find_periodic_runs(docs)
    by_id = {r.doc_id: r for r in found.collect()}
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    assert len(by_id) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 70_000, 1)] if len(words) == 70_000 else all_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        collapsed = " ".join(w for n, w in enumerate(words) if n not in gone)
        assert [tuple(r) for r in by_id[i].runs] == runs
        assert by_id[i].collapsed == collapsed and by_id[i].n_words == len(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None, None, None)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.runs_sha256 == sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)) and d.collapsed_sha256 == sha(collapsed)
    assert find_periodic_runs(docs.limit(0)).count() == 0


def trie(conversations, branches):
    """Every node with its figures, from texts that are written out."""
    rebuilt = dict(conversations)
    for conv, base, head in branches:
        rebuilt[conv] = conversations.get(base, [])[:head] + conversations[conv][head:]
    members = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        children = [below[n] for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        below[node] = (len(children), sum(c[1] for c in children) or 1, saved + sum(c[2] for c in children))
    return {
        (min(convs), len(node)): (
            min(members[node[:-1]]) if node else None, len(convs), *below[node],
            sha(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))),
        )
        for node, convs in members.items()
    }


TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, at int"


def test_trie_equals_the_one_of_written_out_conversations(spark):
    rng = random.Random(6)
    said = ["yes", "no no", "", "a b c"]  # made-up chat turns
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(said)) for c in range(60) for t in range(rng.randrange(1, 6))]
    rows += [(100, t, "user", f"long {t // 2}") for t in range(500)]
    rows += [(101, None, None, "first"), (101, 0, "user", None), (101, 0, "user", "b"), (101, 0, "user", "b")]
    conversations = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    branches = [(c, rng.choice([0, 7, 100, 999]), rng.randrange(4)) for c in range(60)] + [(101, 100, 300)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, 1, "user", "lost", "x", 1)], TURNS)
    plan = spark.createDataFrame(branches, "conv_id bigint, base_id bigint, head int")
    for plan, listed in ((plan, branches), (None, [])):
        got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in with_end_digests(*build_trie(turns, plan)).collect()}
        assert got == trie(conversations, listed)
    assert with_end_digests(*build_trie(turns.limit(0))).count() == 0


def test_sums_run_on_across_blocks(spark):
    rows = spark.range(1000).selectExpr("id % 3 as conv", "id as n", "id * id as v")
    got = {r.n: r.v for r in running_sums(rows, "conv", "n", (rows["n"] / 64).cast("bigint"), ["v"]).collect()}
    assert got == {n: sum(k * k for k in range(n % 3, n + 1, 3)) for n in range(1000)}


def test_hosts_paths_and_listed_rules(spark):
    urls = {
        "http://EXAMPLE.net/en/x?a=/b": ("example.net", "/en/x", "example.net/en/", "allow"),
        "https://www.example.net/EN/": ("www.example.net", "/EN/", "net/", "block"),
        "x://counterexample.net/en/": ("counterexample.net", "/en/", "net/", "block"),
        "http://net#a://b": ("net", "", None, None),
        "http://a.org/fr/?q": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://É.org?/fr/": ("É.org", "", None, None),
        "www.example.net/en/": ("", "", None, None),
        "://": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate([*urls, None])], "page_id bigint, url string, host string, verdict string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(urls) + 1
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0
    assert [r.verdict for r in judge_urls(pages.where("page_id = 8")).collect()] == ["allow"]  # nothing to learn from


def test_mined_rules_equal_brute_force(spark):
    rng = random.Random(8)
    tokens = {}
    for i in range(400):
        bad = rng.random() < 0.4
        tokens[i] = (f"http://{'casino-' if bad else ''}{rng.choice('abc')}.{rng.choice(['com', 'org'])}/{rng.choice(['en', 'de'])}/{i}", "block" if bad or rng.random() < 0.02 else "allow")
    rows = spark.createDataFrame([(u, v) for u, v in tokens.values()], "url string, verdict string")
    known = with_host_and_path(rows).withColumn("tokens", url_tokens()).select("tokens", "verdict")
    sets = [(frozenset(r.tokens), r.verdict) for r in known.collect()]
    rules = mine_rules(known, support=0.05, confidence=0.95)
    listed = rules.collect()
    assert any(r.tokens == ["name casino"] and r.verdict == "block" for r in listed)
    for r in listed:
        having = [v for s, v in sets if s >= set(r.tokens)]
        assert r.confidence == pytest.approx(having.count(r.verdict) / len(having)) and r.confidence >= 0.95
        assert r.support == pytest.approx(having.count(r.verdict) / len(sets)) and r.support >= 0.05
    # every single token and pair that passes both thresholds is there
    single = {frozenset([a, b]) for s, _ in sets for a in s for b in s}
    for combination in single:
        having = [v for s, v in sets if s >= combination]
        for verdict in ("allow", "block"):
            passes = having.count(verdict) >= 0.05 * len(sets) and having.count(verdict) >= 0.95 * len(having)
            assert passes == any(set(r.tokens) == combination and r.verdict == verdict for r in listed)
    best = {frozenset(r.tokens): r for r in match_rules(known, rules).collect()}
    for s in {s for s, _ in sets}:
        fitting = [r for r in listed if s >= set(r.tokens)]
        assert (s in best) == bool(fitting)
        if fitting:
            assert best[s].confidence == max(r.confidence for r in fitting)


def test_test_items_of_any_length_and_script_equal_brute_force(spark):
    rng = random.Random(9)
    spaced = [f"w{i}" for i in range(12)]
    unspaced = "光合作用是什么"
    text = lambda n: " ".join("".join(rng.choice(unspaced) for _ in range(rng.randrange(1, 9))) if rng.random() < 0.3 else rng.choice(spaced) for _ in range(n))
    docs = {i: text(rng.randrange(60)) for i in range(150)}
    items = {i: text(rng.randrange(5)) for i in range(40)} | {40: "", 41: None, 42: "光合作用是什么?", 43: "W1, w2 w3"}
    docs |= {150: "x y 光合作用是什么 z", 151: "a w1 W2; w3 b", 152: None, 153: docs[3]}
    cut = lambda t: re.findall(f"[{unspaced}]|w\\d+|[a-z]", (t or "").lower())
    expected = {}
    for item, words in ((i, cut(t)) for i, t in items.items()):
        length = min(5, len(words))
        wanted = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} if words else set()
        for doc, own in ((d, cut(t)) for d, t in docs.items()):
            shared = len(wanted & {tuple(own[k : k + length]) for k in range(len(own) - length + 1)})
            if wanted and shared >= 0.8 * len(wanted):
                expected[doc, item] = (shared, len(wanted))
    table = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} bigint, text string")
    got = {(r.doc_id, r.item_id): (r.shared, r.item_shingles) for r in contained_items(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got == expected and (150, 42) in got and (151, 43) in got
