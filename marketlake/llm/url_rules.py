"""URL filter: listed site rules, and association rules mined from what those decide.

URLs that a site rule decides are labelled examples.  FP-growth finds the
combinations of URL tokens that come with one verdict often and reliably enough.
A rule lies in an inverted index under its rarest token, so a URL is compared
only with rules that have one of its tokens there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table

BLOCK, ALLOW = "block", "allow"
#: Verdict, host and beginning of the path.
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
#: Labelled URLs that rules are mined from, about.
EXAMPLES = 200_000
#: Share of the examples that hold a rule's tokens and verdict, and of those with its tokens that have its verdict.
SUPPORT, CONFIDENCE = 0.01, 0.9

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    split = pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
    host = F.translate(F.regexp_extract("_rest", r"^([^/?#]*)", 1), _UPPER, _UPPER.lower())
    return split.withColumns({"host": host, "path": F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)}).drop("_rest")


def site_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest listed rule that fits ``host`` (or a domain above it) and ``path``: ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``, sorted.

    The host gives each domain it lies in and the words of its names below the
    top one, the path its segments by place and its file ending; numbers count as 0.
    """
    return F.expr(
        r"""
        array_sort(array_distinct(filter(concat(
            transform(sequence(1, size(split(host, '[.]'))), n -> 'in ' || substring_index(host, '.', -n)),
            transform(split(regexp_replace(host, '[.]?[^.]*$', ''), '[.-]'), w -> 'name ' || regexp_replace(w, '[0-9]+', '0')),
            transform(split(path, '/'), (s, i) -> 'part ' || i || ' ' || regexp_replace(s, '[0-9]+', '0')),
            array('ending ' || regexp_extract(path, '[.]([A-Za-z0-9]+)$', 1))
        ), t -> NOT endswith(t, ' '))))
        """
    )


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, examples: int = EXAMPLES) -> DataFrame:
    """Token combinations that tell a verdict: ``tokens``, ``verdict``, ``confidence``, ``support`` and ``token``, the rarest.

    ``labelled`` has ``tokens`` and ``verdict``.  About ``examples`` of its rows
    are used, so the number of frequent combinations doesn't grow with the
    table.  Without labelled rows there are no rules.
    """
    total = labelled.count()
    if total > examples:
        labelled = labelled.sample(examples / total, seed=7)
    marked = saved(labelled.select(F.array_append("tokens", F.concat(F.lit("verdict "), "verdict")).alias("items")))
    if marked.isEmpty():
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double, token string")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(marked)
    rules = model.associationRules.where("startswith(consequent[0], 'verdict ')").select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support"
    )
    often = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rarest = Window.partitionBy("tokens", "verdict").orderBy("freq", "token")
    spread = rules.withColumn("token", F.explode("tokens")).join(often, "token").withColumn("_nth", F.row_number().over(rarest))
    return saved(spread.where("_nth = 1").select("tokens", "verdict", "confidence", "support", "token"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Best mined rule for each distinct set of ``tokens``: ``verdict``, ``confidence`` and ``because``, the rule's tokens.

    The most confident rule counts, then the one with most support, then the shortest.
    """
    listed = rules.select(F.col("tokens").alias("because"), "verdict", "confidence", "support", "token")
    wanted = urls.select("tokens").distinct().withColumn("token", F.explode("tokens"))
    fitting = wanted.join(listed, "token").where("forall(because, t -> array_contains(tokens, t))")
    best = F.max(F.struct("confidence", "support", (-F.size("because")).alias("brevity"), "verdict", "because")).alias("best")
    return fitting.groupBy("tokens").agg(best).select("tokens", "best.verdict", "best.confidence", "best.because")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Allow or block every page by its ``url``.

    A listed rule decides where one fits, else the best mined rule, else the page
    is allowed.  Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed
    one), ``verdict``, and ``confidence`` and ``because`` for a mined rule.  A
    null URL has an empty host and path.  Repeated rows each get their row; other
    columns are ignored.
    """
    split = with_host_and_path(pages.select("page_id", F.col("url").cast("string")))
    known = split.withColumns({"tokens": url_tokens(), "listed": site_rule(rules)}).drop("url")
    labelled = known.where("listed is not null").select("tokens", "listed.verdict")
    open_ones = known.where("listed is null")
    mined = match_rules(open_ones, mine_rules(labelled)).withColumnRenamed("verdict", "mined")
    none = {"confidence": F.lit(None).cast("double"), "because": F.lit(None).cast("array<string>")}
    decided = known.where("listed is not null").select("page_id", "host", "path", "listed.rule", "listed.verdict").withColumns(none)
    return decided.unionByName(
        open_ones.join(mined, "tokens", "left").select(
            "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("mined", F.lit(ALLOW)).alias("verdict"), "confidence", "because"
        )
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every stored page."""
    return judge_urls(table(spark, folder, "pages"))
