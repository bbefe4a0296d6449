"""Crash recovery tests: a restarted job must match an uninterrupted run, regardless of where it failed."""

from collections import Counter
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.plans import counters, customers, ingest, monitoring
from rollcall.sources.dated import DatePartitionedTable
from rollcall.sources.versioned import VersionedTable
from tests.support import assert_matches_sql

MIDDLE_BATCH = 2


@pytest.fixture
def crashed_tables(monkeypatch):
    """Inject one crash after each table writes the middle batch. Return a list tracking the affected tables."""
    crashes, append_counts = [], Counter()
    original_write = VersionedTable._write
    original_append = DatePartitionedTable.append

    def write_and_crash(table, rows, kind, version, options):
        result = original_write(table, rows, kind, version, options)
        if version == MIDDLE_BATCH and (table.path, kind) not in crashes:
            crashes.append((table.path, kind))
            raise OSError("planned crash")
        return result

    def append_and_crash(table, rows):
        original_append(table, rows)
        append_counts[table.path] += 1
        if append_counts[table.path] == MIDDLE_BATCH:
            crashes.append((table.path, "append"))
            raise OSError("planned crash")

    monkeypatch.setattr(VersionedTable, "_write", write_and_crash)
    monkeypatch.setattr(DatePartitionedTable, "append", append_and_crash)
    return crashes


@pytest.mark.parametrize(
    "job",
    [
        counters.resume_geography,
        counters.stream_change_feed,
        counters.stream_country_ages,
        customers.stream_customer_upsert,
        ingest.stream_dedup_records,
        monitoring.stream_update_sessions,
    ],
)
def test_job_recovers_from_crash_after_any_write(
    spark, odd_dir, tmp_path, as_if_large, crashed_tables, job
):
    result_df, attempts = None, 0
    while result_df is None:
        assert attempts == len(crashed_tables), "the job failed without a planned crash"
        attempts += 1
        with suppress(StreamingQueryException, OSError):
            result_df = job(spark, odd_dir, tmp_path)
    assert len(crashed_tables) >= 2
    assert_matches_sql(job, result_df, odd_dir)
