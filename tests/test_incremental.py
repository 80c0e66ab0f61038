"""Tests that incremental jobs are unaffected by batch boundaries, arrival order, duplicates, failures and restarts."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import IncrementalFeed, make_delivery, make_transaction
from txrisk.jobs import JOBS
from txrisk.settings import DEFAULT_SETTINGS
from txrisk.sources import files
from txrisk.sources.store import TableStore
from txrisk.streaming.feed import read_feed, start
from txrisk.streaming.ingest import CURRENT_VERSIONS_TABLE, track_versions

ONE_FILE_PER_BATCH = replace(DEFAULT_SETTINGS, stream_batch_bytes=1)


@pytest.fixture
def feed(tmp_path):
    return IncrementalFeed(tmp_path, generate_edge_case_tables()["tx_history"])


@pytest.fixture
def thirds():
    """Split the shuffled feed into three parts so that versions and duplicates arrive separately and out of order."""
    deliveries = generate_edge_case_tables()["tx_feed"]
    return [deliveries[offset::3] for offset in range(3)]


@pytest.fixture
def stop_at_commit_3(monkeypatch):
    """Return a runner that fails a stream after the store's third commit, before that batch is checkpointed."""
    create_text = files.create_text

    def create_text_then_fail(session, path, text):
        create_text(session, path, text)
        if path.endswith("00000003.json"):
            raise OSError("stopped for the test")

    def run_until_failure(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(files, "create_text", create_text_then_fail)
            run_stream()

    return run_until_failure


def test_running_query_applies_correction_among_many_duplicates(spark, feed):
    store = TableStore(spark, feed.out_dir)
    original_tx = make_transaction("t", 1, "A", "B")
    feed.deliver([make_delivery(1, original_tx)])
    query = start(
        spark,
        track_versions(
            read_feed(spark, f"{feed.data_dir}/tx_feed.parquet", DEFAULT_SETTINGS),
            store,
        ),
    )
    try:
        query.processAllAvailable()
        feed.deliver(
            [
                make_delivery(2, original_tx, amount=99.0),
                *[make_delivery(1, original_tx)] * 30_000,
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row.amount, row.versions)
        for row in store.read(CURRENT_VERSIONS_TABLE).collect()
    ] == [(99.0, 2)]
