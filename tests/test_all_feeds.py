"""Feeds of one call are ingested side by side."""

import tempfile
import threading

from marketlake.plans import ingest


def test_feeds_do_not_wait_for_each_other(spark, sf_tiny, monkeypatch):
    together, one = threading.Barrier(ingest.FEEDS_AT_ONCE, timeout=60), ingest.ingest_feed
    first = iter(range(ingest.FEEDS_AT_ONCE))

    def meeting(*args, **kwargs):
        if next(first, None) is not None:
            together.wait()
        return one(*args, **kwargs)

    monkeypatch.setattr(ingest, "ingest_feed", meeting)
    report = ingest.ingest_all_feeds(spark, sf_tiny, tempfile.mkdtemp())
    assert {r.feed for r in report.collect()} == set(ingest.FEEDS)
