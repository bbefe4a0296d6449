import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollcall.model import INPUT_TABLES
from rollcall.operators import timeline
from rollcall.sources import tables, versioned
from tests.odd_tables import write_edge_case_tables
from tests.support import append_input_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with a large, fractional-hour UTC offset to expose time zone assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small input tables with dirty, edge-case data."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a directory of empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_TABLES:
        append_input_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(scope="class")
def as_if_large(spark):
    """Lower size thresholds so small inputs exercise the large-data paths: one file per batch and hot-key splitting."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {tables.BATCH_BYTES_SETTING: "13000"}
    ):
        patch.setattr(versioned, "SMALL_TABLE_BYTES", 0)
        patch.setattr(versioned, "BYTES_PER_WANTED_KEY", 0)
        patch.setattr(versioned, "MAX_UPSERTS", 2)
        patch.setattr(timeline, "SMALL_TABLE_ROWS", 0)
        patch.setattr(timeline, "MIN_SEGMENT_ROWS", 20)
        patch.setattr(timeline, "MAX_SEGMENT_ROWS", 20)
        yield
