"""End-to-end medallion pipeline, from the topic through Bronze and Silver to the seven Gold tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.model import (
    DEMOGRAPHICS,
    EVENT_COLUMNS,
    GEOGRAPHY,
    RECORD_COLUMNS,
    RECORD_ORDER,
)
from rollcall.operators.audits import run_quality_gate, summarize_tables
from rollcall.operators.records import clean_events
from rollcall.operators.views import latency_view, quality_view, with_age_group
from rollcall.sources import names
from rollcall.sources.files import HadoopPath
from rollcall.sources.topics import Topic
from rollcall.sources.versioned import overwrite_table
from rollcall.streaming import runner
from rollcall.streaming.counters import CounterFlow
from rollcall.streaming.customers import CustomerFlow
from rollcall.streaming.flow import Flow, LatestRowFlow
from rollcall.streaming.sinks import AppendTable

_CUSTOMER_VIEWS = {"quality": quality_view, "metrics": latency_view}
# Catalog name override: dashboards query this table by a longer name.
CATALOG_NAMES = {"gold_metrics": "gold_pipeline_metrics"}


class Layers:
    """Manages the nine tables under the ``namespace`` directory and the five streams that populate them.

    Each stream has its own checkpoint, so it can fail or lag without blocking the others. The tables are therefore
    mutually consistent only once all streams have caught up. ``clock`` overrides the wall clock as processing time.
    If ``schema`` is set, the tables are also registered in that catalog schema and refreshed as they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        clock: Column | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.namespace = str(namespace)
        self.clock = clock
        self.schema = schema
        self.bronze = AppendTable(spark, f"{namespace}/bronze", RECORD_COLUMNS)
        self.silver = AppendTable(spark, f"{namespace}/silver", EVENT_COLUMNS)
        self.customers = CustomerFlow(
            spark, f"{namespace}/customers", _CUSTOMER_VIEWS, order=RECORD_ORDER
        )
        self.demographics = CounterFlow(
            spark, f"{namespace}/demographics", DEMOGRAPHICS, order=RECORD_ORDER
        )
        self.geography = CounterFlow(
            spark, f"{namespace}/geography", GEOGRAPHY, order=RECORD_ORDER
        )

    @property
    def gold_flows(self) -> dict[str, Flow]:
        return {
            "customers": self.customers,
            "demographics": self.demographics,
            "geography": self.geography,
        }

    def run(self, topic: Topic) -> None:
        """Process all available topic records through each layer in turn. No-op if there is no new input."""
        runner.await_all(self.start_bronze(topic))
        self.catch_up()

    def catch_up(self) -> None:
        """Process all available Bronze records through Silver and Gold."""
        runner.await_all(self.start_silver())
        with runner.running(self.start_gold()) as queries:
            runner.await_all(*queries)
        self.enter_in_catalog()

    def run_forever(self, topic: Topic, interval: str) -> None:
        """Run all streams with the given trigger ``interval`` until one fails or the caller is interrupted."""
        with runner.running(self.start(topic, interval)) as queries:
            registered_offsets = None
            while queries:
                queries = runner.wait(queries, seconds=1)
                if registered_offsets != (
                    current_offsets := list(map(runner.reached, queries))
                ):
                    self.enter_in_catalog()
                    registered_offsets = current_offsets

    def start(self, topic: Topic, interval: str) -> Iterator[StreamingQuery]:
        """Start all five streams to run indefinitely. Pass the result to ``runner.running``."""
        yield self.start_bronze(topic, interval)
        yield self.start_silver(interval)
        yield from self.start_gold(interval)

    def start_bronze(self, topic: Topic, interval: str | None = None) -> StreamingQuery:
        HadoopPath(self.spark, self.namespace).make_folder()
        return self.bronze.start(topic.stream(self.spark), interval)

    def start_silver(self, interval: str | None = None) -> StreamingQuery:
        return self.silver.start(
            clean_events(self.bronze.stream(), self.clock), interval
        )

    def start_gold(self, interval: str | None = None) -> Iterator[StreamingQuery]:
        for flow in self.gold_flows.values():
            yield flow.start(with_age_group(self.silver.stream()), interval)

    def tables(self) -> dict[str, DataFrame]:
        """Return all nine tables, keyed by name."""
        gold = {
            name: _read_flow_table(flow, table)
            for name, (flow, table) in self._gold_tables().items()
        }
        return {
            "users_bronze": self.bronze.read(),
            "users_silver": self.silver.read(),
            **gold,
        }

    def audit(self, topic: Topic) -> tuple[DataFrame, DataFrame]:
        """Reconcile the caught-up tables against the topic. Write and return the table inventory and check results."""
        tables = self.tables()
        inventory = overwrite_table(
            summarize_tables(tables), f"{self.namespace}/audit/inventory"
        )
        checks = overwrite_table(
            run_quality_gate(tables, inventory, topic.read(self.spark)),
            f"{self.namespace}/audit/checks",
        )
        return inventory, checks

    def enter_in_catalog(self) -> None:
        """Register a catalog view of each table as of its last committed batch. No-op if ``schema`` is not set."""
        if not self.schema:
            return
        names.create_schema(self.spark, self.schema, f"{self.namespace}/catalog")
        for name, table in {
            "users_bronze": self.bronze,
            "users_silver": self.silver,
        }.items():
            names.create_view(
                self.spark,
                self.schema,
                name,
                names.folder_query(table.read(), table.path),
            )
        versions = {flow: flow.version() for flow in self.gold_flows.values()}
        for name, (flow, table) in self._gold_tables().items():
            query = names.version_query(
                _read_flow_table(flow, table), flow.tables[table], versions[flow]
            )
            names.create_view(
                self.spark, self.schema, CATALOG_NAMES.get(name, name), query
            )

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def _gold_tables(self) -> dict[str, tuple[LatestRowFlow, str]]:
        return {
            "gold_customers": (self.customers, "state"),
            "gold_data_quality": (self.customers, "quality"),
            "gold_metrics": (self.customers, "metrics"),
            "gold_demographic_state": (self.demographics, "state"),
            "gold_demographics": (self.demographics, "counters"),
            "gold_geography_state": (self.geography, "state"),
            "gold_geography": (self.geography, "counters"),
        }


def _read_flow_table(flow: LatestRowFlow, table_name: str) -> DataFrame:
    return flow.state() if table_name == "state" else flow.read(table_name)
