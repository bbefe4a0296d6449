"""End-to-end tests for the bronze, silver and gold layers. All records, valid and malformed, are synthetic."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollcall.model import RECORD_COLUMNS
from rollcall.operators import audits
from rollcall.plans import layers as jobs
from rollcall.sources.topics import FolderTopic
from rollcall.streaming import drill, runner
from rollcall.streaming.freshness import FreshnessMonitor
from rollcall.streaming.layers import CATALOG_NAMES, Layers
from tests.support import (
    create_arrow_table,
    at,
    append_input_file,
    payload,
    record,
    collect_dicts,
    count_row_tuples,
)


def make_city_record(user_id, city, offset, time):
    return record(payload(user_id, location={"city": city}), offset, time)


FIRST_BATCH = [
    make_city_record("a", "X", 9, 10),
    make_city_record("b", "X", 1, None),
    record("{cut", 2, 15),
]
SECOND_BATCH = [
    make_city_record("a", "lost tie", 3, 10),
    make_city_record("b", "Y", 4, 200),
    record(None, 5, 300),
]


def create_topic(data_dir, *batches):
    for rows in batches:
        append_input_file(data_dir, "topic_records", rows)
    return FolderTopic(f"{data_dir}/topic_records.parquet", files_per_batch=1)


def contents(layers):
    return {name: count_row_tuples(table) for name, table in layers.tables().items()}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build the layers in two incremental runs and return them with their source topic."""
    data_dir = tmp_path_factory.mktemp("built")
    Layers(spark, data_dir / "layers", clock=F.lit(at(100))).run(
        create_topic(data_dir, FIRST_BATCH)
    )
    layers = Layers(spark, data_dir / "layers", clock=F.lit(at(150)))
    topic = create_topic(data_dir, SECOND_BATCH)
    layers.run(topic)
    return layers, topic


def test_gold_tables_agree_on_latest_record_across_batches(built):
    tables = built[0].tables()
    assert count_row_tuples(tables["gold_customers"].select("user_id", "city")) == {
        ("a", "X"): 1,
        ("b", "Y"): 1,
    }
    assert count_row_tuples(tables["gold_metrics"]) == {
        ("a", at(10), at(100), 90): 1,
        ("b", at(200), at(150), 0): 1,
    }
    assert count_row_tuples(tables["gold_geography"]) == {
        (None, None, "X", 1): 1,
        (None, None, "Y", 1): 1,
    }
    assert count_row_tuples(tables["gold_demographics"]) == {(None, "51+", None, 2): 1}
    assert [len(table.columns) for table in tables.values()] == [
        7,
        31,
        30,
        12,
        4,
        5,
        4,
        5,
        4,
    ]


def test_rerun_without_new_input_is_noop(spark, built):
    layers, topic = built
    initial_contents = contents(layers)
    versions = [flow.version() for flow in layers.gold_flows.values()]
    Layers(spark, layers.namespace).run(topic)
    assert contents(layers) == initial_contents
    assert [flow.version() for flow in layers.gold_flows.values()] == versions


def test_registered_views_are_queryable_in_sql(spark, built):
    built[0].register_views()
    assert spark.sql("SELECT sum(customer_count) FROM gold_geography").first()[0] == 2


def test_catalog_tables_reflect_each_run_in_another_session(spark, tmp_path):
    layers = Layers(spark, tmp_path / "layers", schema="served")
    reader_session = spark.newSession()
    for batch, expected_count in (
        ([], 0),
        (FIRST_BATCH, 2),
        ([*SECOND_BATCH, make_city_record("c", "X", 6, 0)], 3),
    ):
        layers.run(create_topic(tmp_path, batch))
        totals_sql = "SELECT count(*), (SELECT coalesce(sum(customer_count), 0) FROM served.gold_geography)"
        assert reader_session.sql(
            f"{totals_sql} FROM served.gold_customers"
        ).first() == (expected_count, expected_count)
    actual = {
        name: count_row_tuples(
            reader_session.table(f"served.{CATALOG_NAMES.get(name, name)}")
        )
        for name in layers.tables()
    }
    assert actual == contents(layers)


def test_catalog_tables_update_while_streams_are_running(spark, tmp_path, monkeypatch):
    reader_session = spark.newSession()
    original_wait = runner.wait
    poll_attempts = iter(range(90))

    def wait_until_published(queries, seconds):
        next(poll_attempts)
        if (
            reader_session.catalog.tableExists("live.gold_geography")
            and reader_session.table("live.gold_customers").count() == 2
        ):
            return []
        return original_wait(queries, seconds)

    monkeypatch.setattr(runner, "wait", wait_until_published)
    Layers(spark, tmp_path / "layers", schema="live").run_forever(
        create_topic(tmp_path, FIRST_BATCH), "200 milliseconds"
    )
    assert reader_session.table("live.users_bronze").count() == 3


def test_serve_named_tables_is_idempotent(spark, tmp_path):
    create_topic(tmp_path, FIRST_BATCH, SECOND_BATCH)
    first_run, second_run = (
        count_row_tuples(
            jobs.serve_named_tables(spark, tmp_path, tmp_path / "job", "again", at(100))
        )
        for _ in range(2)
    )
    assert first_run == second_run and {
        (1, "users_bronze", 3, None, at(15)),
        (2, "users_silver", 4, 2, at(200)),
    } < set(first_run)
    assert spark.table("again.users_bronze").count() == 6


def test_quality_gate_passes_on_valid_tables(built):
    layers, topic = built
    summary_df, checks_df = layers.audit(topic)
    assert summary_df.count() == 9
    assert count_row_tuples(checks_df.select("status")) == {("PASS",): 11, ("INFO",): 1}


def test_quality_gate_detects_each_injected_fault(spark, built):
    layers, topic = built
    tables = layers.tables()
    assert audits.reconcile_layer_counts(tables).first().gold_in_sync
    tables["users_bronze"] = tables["users_bronze"].filter("record_offset > 1")
    tables["users_silver"] = tables["users_silver"].withColumn(
        "user_id", F.nullif("user_id", F.lit("b"))
    )
    tables["gold_metrics"] = tables["gold_metrics"].withColumn(
        "processing_latency_seconds", F.lit(-1)
    )
    tables["gold_geography"] = tables["gold_geography"].withColumn(
        "customer_count", F.lit(2)
    )
    tables["gold_data_quality"] = tables["gold_data_quality"].limit(0)

    checks_df = audits.run_quality_gate(
        tables, audits.summarize_tables(tables), topic.read(spark)
    )
    assert {
        row.check_name for row in checks_df.filter("status = 'FAIL'").collect()
    } == {
        "bronze_count",
        "critical_null_records",
        "negative_records",
        "geography_total",
        "quality_count",
    }
    assert not audits.reconcile_layer_counts(tables).first().gold_in_sync
    summary_rows = audits.summarize_tables(tables, min_rows=1).collect()
    assert [row.table_name for row in summary_rows] == sorted(tables)
    assert [row.table_name for row in summary_rows if row.status == "FAIL"] == [
        "gold_data_quality"
    ]


def test_recovery_drill_leaves_backlog_that_restart_processes(spark, tmp_path):
    topic = create_topic(tmp_path, FIRST_BATCH, SECOND_BATCH)
    layers = Layers(spark, tmp_path / "layers")
    drill.interrupt(spark, topic, layers.namespace)
    after_interrupt = contents(layers)
    assert (
        after_interrupt["users_bronze"].total() == 3
        and after_interrupt["gold_demographic_state"]
    )
    assert (
        not after_interrupt["gold_geography_state"]
        and not after_interrupt["gold_geography"]
    )
    assert [
        layers.geography.tables[name].version() for name in ("state", "counters")
    ] == [1, 0]

    layers.run(topic)
    after_restart = contents(layers)
    assert after_restart["users_bronze"] == count_row_tuples(topic.read(spark))
    assert after_restart["users_silver"] >= after_interrupt["users_silver"]
    assert after_restart["gold_geography"] == {
        (None, None, "X", 1): 1,
        (None, None, "Y", 1): 1,
    }


@pytest.mark.parametrize(
    "files", [0, 1, 3], ids=["a bare file", "a folder of one file", "a folder of three"]
)
def test_recovery_drill_leaves_backlog_for_any_file_layout(
    spark, tmp_path, monkeypatch, files
):
    if files:
        create_topic(
            tmp_path,
            *(
                [*FIRST_BATCH, *SECOND_BATCH][file_index::files]
                for file_index in range(files)
            ),
        )
    else:
        pq.write_table(
            create_arrow_table([*FIRST_BATCH, *SECOND_BATCH], RECORD_COLUMNS),
            tmp_path / "topic_records.parquet",
        )
    unread_counts = []
    original_interrupt = drill.interrupt
    monkeypatch.setattr(
        drill,
        "interrupt",
        lambda *args: unread_counts.append(original_interrupt(*args)),
    )
    assert count_row_tuples(
        jobs.restart_all_layers(spark, tmp_path).select("silver_rows")
    ) == {(2,): 2}
    assert 0 < unread_counts[0] < 6


def test_recovery_drill_logs_when_no_backlog_remains(spark, tmp_path, caplog):
    assert (
        drill.interrupt(spark, create_topic(tmp_path, FIRST_BATCH), tmp_path / "layers")
        == 0
    )
    assert "no input unread" in caplog.text


def test_delay_is_reported_for_empty_layers_and_not_masked_by_future_timestamps(
    spark, tmp_path
):
    layers = Layers(spark, tmp_path / "layers")
    next_year = (datetime.now(UTC) - at(0)).total_seconds() + 365 * 86_400
    topic = create_topic(
        tmp_path,
        [
            make_city_record("a", "X", offset, time)
            for offset, time in enumerate([10, 70, next_year])
        ],
    )

    def measure_delays():
        return dict(
            FreshnessMonitor(layers, topic)
            .measure()
            .select("layer", "delay_seconds")
            .collect()
        )

    runner.await_all(layers.start_bronze(topic))
    runner.await_all(layers.start_silver())
    assert measure_delays() == {"bronze": 0, "silver": 0} | dict.fromkeys(
        layers.gold_flows, 60
    )
    layers.catch_up()
    create_topic(tmp_path, [make_city_record("a", "Y", 3, 100)])
    assert set(measure_delays().values()) == {30}


def test_freshness_monitor_tracks_lag_per_layer(spark, tmp_path):
    layers = Layers(spark, tmp_path / "layers")
    layers.run(create_topic(tmp_path, FIRST_BATCH))
    topic = create_topic(tmp_path, SECOND_BATCH)

    def measure_lags():
        freshness_df = FreshnessMonitor(layers, topic).measure()
        return {
            row.layer: (row.backlog_rows, row.delay_seconds)
            for row in freshness_df.collect()
        }

    downstream_lags = dict.fromkeys(["silver", *layers.gold_flows], (2, 190.0))
    assert measure_lags() == {"bronze": (3, 285.0), **downstream_lags}
    runner.await_all(layers.start_bronze(topic))
    runner.await_all(layers.start_silver())
    assert measure_lags() == {**downstream_lags, "bronze": (0, 0.0), "silver": (0, 0.0)}
    layers.catch_up()
    assert set(measure_lags().values()) == {(0, 0.0)}
    assert FreshnessMonitor(layers, topic).readings().count() == 3 * 5


def test_live_freshness_monitor_stops_streams_once_caught_up(spark, odd_dir, tmp_path):
    readings = collect_dicts(
        jobs.live_freshness_monitor(spark, odd_dir, tmp_path).orderBy("reading")
    )
    assert not spark.streams.active and all(
        row["delay_seconds"] is not None for row in readings
    )
    tables = Layers(spark, tmp_path).tables()
    bronze_count = tables["users_bronze"].count()
    silver_count = tables["users_silver"].count()
    last_reading = sorted(
        (row["taken_rows"], row["backlog_rows"]) for row in readings[-5:]
    )
    assert last_reading == [(silver_count, 0)] * 4 + [(bronze_count, 0)]


def test_wall_clock_latency_is_set_only_for_timestamped_records(spark, tmp_path):
    create_topic(tmp_path, [*FIRST_BATCH, make_city_record("future", "X", 7, 1e10)])
    latencies = dict(
        jobs.build_all_layers(spark, tmp_path)
        .select("user_id", "processing_latency_seconds")
        .collect()
    )
    assert latencies["a"] > 0 and latencies["b"] is None and latencies["future"] == 0
