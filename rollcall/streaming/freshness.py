"""External monitoring of each layer's lag behind the topic while the streams run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import seconds_between
from rollcall.operators.joins import union_all
from rollcall.operators.records import with_payload_fields
from rollcall.session import with_max_shuffle_partitions
from rollcall.sources.dated import DatePartitionedTable
from rollcall.sources.topics import Topic
from rollcall.streaming import runner
from rollcall.streaming.layers import Layers
from rollcall.streaming.sinks import AggregateTable

READING_SCHEMA = """
    reading int, measured_at timestamp, layer string, taken_rows bigint, backlog_rows bigint, newest_record timestamp,
    delay_seconds double
"""


class FreshnessMonitor:
    """Compares each layer's ingested records with those available in the topic. The layers must have been started.

    Running statistics for the topic, Bronze and Silver are stored in the namespace, so each measurement scans only new
    data. The monitor is independent of the running queries and can run in a separate application.
    """

    def __init__(self, layers: Layers, topic: Topic):
        root = f"{layers.namespace}/freshness"
        self._spark = layers.spark
        self._gold_flows = layers.gold_flows
        self._tally = AggregateTable(
            _stream_layer_stats(layers, topic), f"{root}/tally", ["kind"]
        )
        self._readings = DatePartitionedTable(
            layers.spark, f"{root}/readings", READING_SCHEMA, "measured_at"
        )

    def measure(self) -> DataFrame:
        """Record and return a freshness measurement with one row per layer.

        ``backlog_rows`` counts topic records the layer has not yet ingested: all records for Bronze, valid records for
        the other layers. ``delay_seconds`` is the latest such record's timestamp minus the latest ingested timestamp,
        or minus the earliest source timestamp if nothing has been ingested. Future timestamps are ignored.
        """
        gold_stats = [
            flow.intake().withColumn("kind", F.lit(name))
            for name, flow in self._gold_flows.items()
        ]
        runner.await_all(self._tally.start())
        source_stats = {"bronze": _aggregate_stats("valid", "invalid")} | dict.fromkeys(
            ["silver", *self._gold_flows], _aggregate_stats("valid")
        )
        lags = F.array(
            *(
                _layer_lag(layer, _aggregate_stats(layer), stats)
                for layer, stats in source_stats.items()
            )
        )
        (last_reading_id,) = (
            self._readings.read(self._readings.days()[-1:])
            .agg(F.max("reading"))
            .first()
        )
        reading_id = (last_reading_id or 0) + 1
        reading = (
            union_all([self._tally.read(self._spark), *gold_stats])
            .agg(lags.alias("lags"))
            .select(
                F.lit(reading_id).alias("reading"),
                F.current_timestamp().alias("measured_at"),
                F.inline("lags"),
            )
        )
        self._readings.append(reading)
        return self._readings.read(self._readings.days()[-1:]).filter(
            F.col("reading") == reading_id
        )

    def readings(self) -> DataFrame:
        """Return all recorded measurements."""
        return self._readings.read()


def _stream_layer_stats(layers: Layers, topic: Topic) -> DataFrame:
    """Stream row counts and min/max record timestamps for Bronze, Silver, and valid and invalid topic records."""
    layers = Layers(with_max_shuffle_partitions(layers.spark, 2), layers.namespace)
    validity = F.when(F.col("user_id").isNotNull(), "valid").otherwise("invalid")
    streams = [
        with_payload_fields(topic.stream(layers.spark)).select(
            validity, "record_timestamp"
        ),
        layers.bronze.stream().select(F.lit("bronze"), "record_timestamp"),
        layers.silver.stream().select(F.lit("silver"), "injection_timestamp"),
    ]
    records = union_all(stream.toDF("kind", "time") for stream in streams)
    cleaned = records.withColumn(
        "time", F.when(F.col("time") <= F.current_timestamp(), F.col("time"))
    )
    time_bounds = F.min("time").alias("oldest"), F.max("time").alias("newest")
    return cleaned.groupBy("kind").agg(F.count("*").alias("row_count"), *time_bounds)


def _aggregate_stats(*kinds: str) -> Column:
    """Aggregate the row counts and timestamp bounds of the given kinds into a struct."""
    matches_kind = F.col("kind").isin(*kinds)
    row_count = F.coalesce(F.sum(F.when(matches_kind, F.col("row_count"))), F.lit(0))
    oldest = F.min(F.when(matches_kind, F.col("oldest")))
    newest = F.max(F.when(matches_kind, F.col("newest")))
    return F.struct(
        row_count.alias("row_count"), oldest.alias("oldest"), newest.alias("newest")
    )


def _layer_lag(layer: str, layer_stats: Column, source_stats: Column) -> Column:
    backlog = F.greatest(source_stats["row_count"] - layer_stats["row_count"], F.lit(0))
    lag_seconds = seconds_between(
        F.coalesce(layer_stats["newest"], source_stats["oldest"]),
        source_stats["newest"],
    )
    return F.struct(
        F.lit(layer).alias("layer"),
        layer_stats["row_count"].alias("taken_rows"),
        backlog.alias("backlog_rows"),
        layer_stats["newest"].alias("newest_record"),
        F.greatest(F.when(backlog > 0, lag_seconds), F.lit(0.0)).alias("delay_seconds"),
    )
