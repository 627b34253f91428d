"""Persistent customer table, updated from its change feed by batch or streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators.ranking import get_latest_per_key
from patronlens.schema import CUSTOMER_SCHEMA
from patronlens.sources.keyed_table import KeyedTable

_ORDER_COLUMNS = ("changed_at", "update_id")
_STORED_SCHEMA = {
    **CUSTOMER_SCHEMA,
    "changed_at": "timestamp_ntz",
    "update_id": "bigint",
    "is_deleted": "boolean",
}


class CustomerTable:
    """Table of the latest record per customer, ordered by ``changed_at``, then ``update_id``.

    Applying updates is idempotent, and the result does not depend on their order or batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._stored = KeyedTable(spark, path, _STORED_SCHEMA, ("id",), _ORDER_COLUMNS)

    def start_with(self, customers_df: DataFrame) -> None:
        """Write the initial snapshot if none exists. Any update supersedes its records."""
        self._stored.start_with(
            customers_df.selectExpr(
                "*",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
                "bigint(NULL) AS update_id",
                "false AS is_deleted",
            )
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Apply a batch of customer inserts, updates and deletes."""
        self._stored.upsert(get_latest_per_key(updates_df, ["id"], _ORDER_COLUMNS))

    def read(self) -> DataFrame:
        """Return the latest record and ``last_update_id`` of each non-deleted customer."""
        active_df = self._stored.read().filter("NOT is_deleted")
        return active_df.selectExpr(*CUSTOMER_SCHEMA, "update_id AS last_update_id")
