"""Physical plans: built-in expressions only, pushed filters and pruned columns."""

import pytest

from marketlake.plans import chain, ingest, reports, trades


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


@pytest.mark.parametrize(
    "job",
    [
        reports.reply_status,
        reports.futures_basis,
        trades.trade_bars_1m,
        trades.trades_with_index_asof,
        chain.select_option_universe,
        chain.max_pain,
        ingest.quarantine_report,
    ],
)
def test_no_python_in_plan(spark, sf_tiny, job):
    text = plan(job(spark, sf_tiny))
    assert not any(node in text for node in PYTHON_NODES)


def test_feed_filter_reaches_the_scan(spark, sf_tiny):
    text = plan(reports.index_price_bars(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,index_price)" in text


def test_trade_jobs_read_only_needed_columns(spark, sf_tiny):
    text = plan(trades.trade_sequence_gaps(spark, sf_tiny))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<trade_id:string,instrument_name:string,trade_sequence:bigint>" in scan


def test_dedupe_reduces_before_the_shuffle(spark, sf_tiny):
    text = plan(trades.dedupe_trades_global(spark, sf_tiny))
    assert "partial_max_by" in text or "partial_" in text
