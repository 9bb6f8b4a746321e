"""Read incoming files as a stream and write each micro-batch exactly once."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.cleaning import non_finite_as_null
from tablewright.operators.rollups import best_per_group
from tablewright.runtime import create_small_dataframe
from tablewright.sources import files
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.schemas import COLUMN_TYPES, to_ddl_schema

BATCHES_PER_SNAPSHOT = 50


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the stream processes available files and stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def read_file_stream(
    spark: SparkSession, folder: str, table: str, pace: TriggerConfig
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl_schema(COLUMN_TYPES[table]))
    options = {"maxFilesPerTrigger": pace.files_per_batch, "recursiveFileLookup": True}
    return non_finite_as_null(reader.options(**options).parquet(str(folder)))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key. There is no watermark, so arbitrarily late duplicates are dropped.

    Spark shuffles all rows for a key to the task that holds its state. Deduplicating each Arrow
    batch first removes bursts of retries before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    name: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` on each batch of new or updated rows, checkpointing to ``output``."""

    def coalesce_and_process(rows: DataFrame, batch_id: int) -> None:
        # A stateful query keeps a fixed number of shuffle partitions, however small the batch.
        process_batch(
            rows.coalesce(stream_df.sparkSession.sparkContext.defaultParallelism),
            batch_id,
        )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(coalesce_and_process)
        .trigger(**trigger)
        .start(checkpointLocation=output.path(f"progress/{name}"))
    )


def write_batch(
    output: OutputFolder, name: str, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Write a batch to its own partition and read it back. A replay overwrites that partition."""
    return output.table(f"{name}/batch={batch_id}", rows)


def read_batches(output: OutputFolder, name: str, schema: str) -> DataFrame:
    """Read all stored batches with their ``batch`` ID. Return an empty DataFrame if none exist."""
    schema = f"{schema}, batch bigint"
    if not files.exists(output.spark, output.path(name)):
        return create_small_dataframe(output.spark, [], schema)
    return output.spark.read.schema(schema).parquet(output.path(name))


class ChangeLog:
    """A merge-on-read table with one row per ``key``, stored as per-batch changes.

    Snapshots are written periodically and then marked complete. Readers start from the latest
    complete snapshot, so read cost does not grow with the age of the stream. For each key, the row
    with the greatest ``order_by`` values is kept: by default, the one from the latest batch.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str] = ("batch",),
    ):
        self.output = output
        self.schema = schema
        self.key = key
        self.merit = order_by
        self._changes = f"{name}/changes"
        self._snapshots = f"{name}/snapshots"
        self._markers = output.path(f"{name}/finished_snapshots")

    def _last_snapshot(self, up_to: int = sys.maxsize) -> int:
        snapshot_ids = map(
            int, files.list_child_names(self.output.spark, self._markers)
        )
        return max(
            (batch_id for batch_id in snapshot_ids if batch_id <= up_to), default=-1
        )

    def current(self, up_to: int = sys.maxsize) -> DataFrame:
        """Return each key's row as of batch ``up_to`` (by default, the latest batch)."""
        snapshot_id = self._last_snapshot(up_to)
        batch_col = F.col("batch")
        snapshot_df = read_batches(self.output, self._snapshots, self.schema).filter(
            batch_col == snapshot_id
        )
        changes_df = read_batches(self.output, self._changes, self.schema)
        candidates_df = snapshot_df.unionByName(
            changes_df.filter(batch_col.between(snapshot_id + 1, up_to))
        )
        return best_per_group(candidates_df, self.key, self.merit).drop("batch")

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows idempotently, and take a snapshot if one is due."""
        write_batch(self.output, self._changes, changes_df, batch_id)
        if batch_id - self._last_snapshot() >= BATCHES_PER_SNAPSHOT:
            write_batch(self.output, self._snapshots, self.current(), batch_id)
            files.touch(self.output.spark, f"{self._markers}/{batch_id}")
