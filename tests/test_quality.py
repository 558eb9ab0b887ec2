"""Book validation, run reports and the quarantine accounting law."""

import os
import tempfile

from pyspark.sql import functions as F

from builders import envelope, reply, replies_df
from marketlake.plans import ingest, reports
from marketlake.sources.tables import SCHEMAS


def write_replies(spark, rows):
    folder = tempfile.mkdtemp()
    replies_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "responses.parquet"))
    return folder


def book(bid, ask):
    return envelope({"timestamp": 1700000000000, "bids": [[bid, 1]] if bid else [], "asks": [[ask, 1]] if ask else []})


def test_scope_results_and_run_summary(spark):
    trade = {"instrument_name": "BTC-PERPETUAL", "trade_id": "1", "timestamp": 1700000000000, "price": 1, "amount": 1}
    sol = dict(trade, instrument_name="SOL_USDC-PERPETUAL")
    rows = [
        reply("trades", envelope([trade]), reply_id=1, currency="BTC", kind="future"),
        reply("trades", envelope([sol]), reply_id=2, currency="SOL", kind="future"),
        reply("trades", None, reply_id=3, currency="ETH", kind="future", error="timed out"),
        reply("trades", envelope([]), reply_id=4, currency="BTC", kind="option"),
    ]
    folder = write_replies(spark, rows)
    got = {r.scope: r for r in reports.scope_results(spark, folder).collect()}
    assert len(got) == 6
    assert (got["BTC:future"].rows, got["BTC:future"].status) == (1, "ok")
    assert (got["SOL:future"].endpoint_currency, got["SOL:future"].rows) == ("USDC", 1)
    assert (got["ETH:future"].status, got["ETH:future"].message) == ("error", "timed out")
    assert (got["BTC:option"].status, got["BTC:option"].rows) == ("ok", 0)
    assert got["ETH:option"].status == "error" and got["ETH:option"].rows == 0
    s = reports.run_summary(spark, folder).first()
    assert (s.replies, s.rows_written, s.errors, s.status) == (4, 2, 1, "partial")


def test_quarantine_accounting_law(spark, sf_small):
    """accepted + rejected + dropped = all elements of readable replies, per feed."""
    replies = spark.read.schema(SCHEMAS["responses"]).parquet(os.path.join(sf_small, "responses.parquet"))
    for feed in ingest.FEEDS:
        n = ingest.normalize_feed(replies, feed).dropDuplicates(["reply_id", "pos"])
        counts = {r.outcome: r["count"] for r in n.groupBy("outcome").count().collect()}
        elements = n.where(F.col("pos").isNotNull()).count()
        assert counts.get("accepted", 0) + counts.get("rejected", 0) + counts.get("dropped", 0) == elements, feed
    q = ingest.quarantine_report(spark, sf_small)
    assert q.count() == q.select("reply_id", "position").distinct().count()


def test_ingest_rerun_changes_nothing(spark, sf_tiny):
    root = tempfile.mkdtemp()
    first = sorted(map(tuple, ingest.ingest_trades(spark, sf_tiny, root).collect()))
    again = ingest.ingest_trades(spark, sf_tiny, root)
    assert first == sorted(map(tuple, again.collect())) and len(first) > 0
    keys = again.select("instrument_name", "trade_id", "snapshot_time")
    assert keys.count() == keys.distinct().count()
