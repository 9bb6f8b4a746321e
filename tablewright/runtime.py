"""Spark runtime helpers: shared storage, size-checked broadcasts and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from tablewright.functions.columns import quoted

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_LIMIT_BYTES = 32 * 2**20
MAX_CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Thread pools can be nested, so a shared semaphore caps concurrent long-running model fits.
fitting_slots = threading.BoundedSemaphore(MAX_CONCURRENT_ACTIONS)
_checkpoint_setup_lock = threading.Lock()
_setting_lock = threading.Lock()
_open_blocks: dict[SparkSession, tuple[int, str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="tablewright-")
            )
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session until the last overlapping context exits."""
    with _setting_lock:
        ref_count, original_value = _open_blocks.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _open_blocks[spark] = (ref_count + 1, original_value)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _setting_lock:
            ref_count, original_value = _open_blocks.pop(spark)
            if ref_count > 1:
                _open_blocks[spark] = (ref_count - 1, original_value)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of the context; lost partitions are recomputed.

    DataFrames already cached by an outer context are left for that context to unpersist.
    """
    tables = [df for df in tables if not df.storageLevel.useMemory]
    for df in tables:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(tables):
            df.unpersist()


def _variable_length_size_sql(value: str, kind: DataType) -> str | None:
    """Return SQL for a value's size beyond its eight-byte row slot, or None if it fits the slot."""
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(bigint(octet_length({value})), 0)"
    if isinstance(kind, ArrayType):
        element_size = _variable_length_size_sql("element", kind.elementType)
        total_size = (
            f"aggregate({value}, 16L, (size, element) -> size + 8 + {element_size})"
        )
        return f"coalesce({total_size if element_size else f'16 + 8L * array_size({value})'}, 0)"
    if isinstance(kind, MapType):
        arrays = {
            f"map_keys({value})": kind.keyType,
            f"map_values({value})": kind.valueType,
        }
        return " + ".join(
            _variable_length_size_sql(expr, ArrayType(dtype))
            for expr, dtype in arrays.items()
        )
    if isinstance(kind, StructType):
        field_sizes = (
            _variable_length_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
        return " + ".join([f"{16 + 8 * len(kind)}L", *filter(None, field_sizes)])
    if isinstance(kind, UserDefinedType | VariantType):
        raise TypeError(f"Values of the type {kind.simpleString()} cannot be measured")
    return None


def fits_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """Check whether a materialized DataFrame, including nested values, fits the broadcast limit."""
    row_size_sql = _variable_length_size_sql("whole", df.schema)
    row_structs = df.selectExpr("struct(*) AS whole")
    size_bytes = collect_single_row(
        row_structs.selectExpr(f"coalesce(sum({row_size_sql}), 0)")
    )[0]
    return size_bytes <= (BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes)


def broadcast_if_small(lookup: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Prepare a lookup table for a join whose other side may have skewed keys.

    The table is materialized and measured. If it fits the limit it is broadcast, so the other side
    is not shuffled. Otherwise a sort-merge join reads two plain shuffles, the plan shape that lets
    adaptive query execution split a skewed key across tasks. In both cases the other side, whose
    size Spark underestimates after an explode, is never broadcast.
    """
    df = materialize(lookup)
    return F.broadcast(df) if fits_broadcast(df, limit_bytes) else df.hint("merge")


def get_partition_count(rows: DataFrame) -> int:
    """Return the number of partitions in ``rows``."""
    return rows.rdd.getNumPartitions()


def repartition_if_underutilized(
    rows: DataFrame, key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive per-row work if the scan uses at most half of the cores.

    ``scan`` is the file scan that ``rows`` derives from, and defaults to ``rows`` itself.
    """
    scan = rows if scan is None else scan
    cores = rows.sparkSession.sparkContext.defaultParallelism
    active_partitions = get_partition_count(scan)
    if cores // 2 < active_partitions <= cores:
        # A file may have more splits than row groups; counting non-empty ones reads only its footer.
        active_partitions = scan.select(F.spark_partition_id()).distinct().count()
    return rows.repartition(cores, key) if active_partitions <= cores // 2 else rows


def collect_single_row(df: DataFrame) -> Row:
    """Collect the single row of a global aggregation."""
    (row,) = df.collect()
    return row


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one row per coefficient."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parallel_map(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item concurrently, and return the results in order."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, and return their results in order."""
    return parallel_map(lambda action: action(), actions)
