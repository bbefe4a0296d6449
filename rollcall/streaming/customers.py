"""Incremental maintenance of the customer view and its derived views through per-batch upserts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import CUSTOMER_COLUMNS, EVENT_ORDER
from rollcall.operators.views import with_full_name
from rollcall.streaming.flow import Batch, LatestRowFlow


class CustomerFlow(LatestRowFlow):
    """Maintains the customer view as ``state``, plus one table for each row-wise transformation in ``views``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
        order: Sequence[str] = EVENT_ORDER,
    ):
        super().__init__(spark, root, CUSTOMER_COLUMNS, order=order)
        self.views = views or {}
        for name, transform in self.views.items():
            self.declare(
                name, transform(self.tables["state"].empty()).schema, self.keys
            )

    def take_over(self, customers: DataFrame) -> None:
        """Bootstrap from a copy of an existing customer view. No-op once the flow has started writing batches."""
        self.seed("state", customers)
        for name, transform in self.views.items():
            self.seed(name, transform(customers))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(with_full_name(stream))

    def apply(self, batch: Batch) -> None:
        updates = self.advance_state(batch)
        for name, transform in self.views.items():
            self.tables[name].add(transform(updates), batch.version)
