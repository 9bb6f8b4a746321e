"""Maintain each contract's current state by upserting deliveries of monthly statements.

A merge writes only the delivery's highest-precedence statements as the next version, then commits
it with a marker named after the delivery. Readers stop at the last committed version, so they never
see an interrupted merge. The state is periodically compacted into a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.reshaping import union_tagged
from tablewright.operators.rollups import best_per_group
from tablewright.plans import job
from tablewright.plans.credit.coverage import STATEMENT_TABLES
from tablewright.sources import files
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.schemas import COLUMN_TYPES, to_ddl_schema
from tablewright.streaming.batches import ChangeLog

# The statement with the greatest values in these columns is kept. They cover every non-key column,
# so the result does not depend on delivery order.
PRECEDENCE_COLUMNS = ("months_balance", "sk_dpd", "name_contract_status", "sk_id_curr")

_KEY = ("product", "sk_id_prev")
_SCHEMA = """
    product string, sk_id_prev bigint, sk_id_curr bigint, months_balance int,
    name_contract_status string, sk_dpd int
"""


class ContractStateTable:
    """A persisted table with one row per product and contract. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output = OutputFolder(spark, output_dir)
        self._markers = self.output.path("contract_states/merged")
        self._log = ChangeLog(
            self.output, "contract_states", _SCHEMA, _KEY, PRECEDENCE_COLUMNS
        )

    def merged_deliveries(self) -> list[str]:
        """Return the names of the merged deliveries in commit order."""
        return [
            name.split("-", 1)[1]
            for name in files.list_child_names(self.spark, self._markers)
        ]

    def current(self) -> DataFrame:
        """Return the state as of the last committed merge."""
        return self._log.current(up_to=len(self.merged_deliveries()))

    def merge(self, delivery_name: str, statements_df: DataFrame) -> None:
        """Upsert contracts from statements, which must include a ``product`` column."""
        version = len(self.merged_deliveries()) + 1
        updates_df = statements_df.select(StructType.fromDDL(_SCHEMA).names)
        self._log.record(best_per_group(updates_df, _KEY, PRECEDENCE_COLUMNS), version)
        files.touch(self.spark, f"{self._markers}/{version:08}-{delivery_name}")


def _read_statement_batch(spark: SparkSession, batch_dir: str) -> dict[str, DataFrame]:
    return {
        product: spark.read.schema(to_ddl_schema(COLUMN_TYPES[table])).parquet(
            f"{batch_dir}/{table}"
        )
        for product, table in STATEMENT_TABLES.items()
        if files.exists(spark, f"{batch_dir}/{table}")
    }


@job
def merge_new_deliveries(
    spark: SparkSession, deliveries_dir: str, output_dir: str
) -> DataFrame:
    """Merge unprocessed deliveries in name order and return the current state.

    A delivery is a directory with Parquet data in ``pos_cash_balance``, ``credit_card_balance`` or
    both. Names that start with ``_`` or ``.`` are skipped, so a producer can stage a delivery and
    rename it when complete.
    """
    state_table = ContractStateTable(spark, output_dir)
    merged_names = set(state_table.merged_deliveries())
    for name in files.list_child_names(spark, str(deliveries_dir)):
        if name in merged_names or name.startswith(("_", ".")):
            continue
        if statements_by_product := _read_statement_batch(
            spark, f"{deliveries_dir}/{name}"
        ):
            state_table.merge(name, union_tagged(statements_by_product, "product"))
    return state_table.current()
