"""SparkSession helpers and recommended settings. No job depends on these settings for correctness."""

from pyspark.sql import SparkSession

_CODEC = "spark.sql.parquet.compression.codec"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so readers can skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Compresses profiles and raw JSON to about half the size of the default codec's output, at similar speed.
    _CODEC: "zstd",
    # Joins on grouping keys such as country rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(app_name: str = "rollcall") -> SparkSession:
    """Get or create the session, applying recommended settings not already set by the cluster or ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, or the recommended codec if none is set."""
    return spark.conf.get(_CODEC, RECOMMENDED_SETTINGS[_CODEC])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def with_max_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Return a new session with the same settings but at most ``max_partitions`` shuffle partitions.

    A streaming aggregation writes one state file per shuffle partition in every micro-batch, and its partition count
    is fixed on the first run. Use this for aggregations with low-cardinality grouping keys.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        new_session.conf.set(key, value)
    new_session.conf.set(
        _SHUFFLE_PARTITIONS, min(max_partitions, shuffle_partitions(spark))
    )
    return new_session
