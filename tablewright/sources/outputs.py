"""Manage the output directory for a job's tables, exports, models and reports."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.runtime import new_temp_path, run_in_parallel, create_small_dataframe
from tablewright.sources import files
from tablewright.sources.csv import CORRUPT_RECORD_COLUMN, write_csv

log = logging.getLogger(__name__)


class OutputFolder:
    """Named outputs under one root directory. Rewriting a name overwrites only that output.

    The root defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        if root is None:
            root = new_temp_path(spark, "output")
            log.info("Results go to %s", root)
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return an output path. Raise if it exists but was not written by a job."""
        marker = self.path(f"_written/{name}")
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is no job's result and is not replaced"
                )
            files.touch(self.spark, marker)
        return self.path(name)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.claim(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a previously written Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def csv(self, name: str, df: DataFrame, single_file: bool = False) -> None:
        """Write CSV files with a header to the directory ``<name>.csv``."""
        write_csv(df, self.claim(f"{name}.csv"), single_file, mode="overwrite")

    def report(self, name: str, df: DataFrame) -> None:
        """Write a small, human-readable report as a single CSV file under ``reports``."""
        self.csv(f"reports/{name}", df, single_file=True)

    def report_counts(self, name: str, counts: Mapping[str, int]) -> None:
        """Log labelled counts and write them as a report."""
        log.info("%s: %s", name, dict(counts))
        self.report(
            name,
            create_small_dataframe(
                self.spark, counts.items(), "item string, count bigint"
            ),
        )

    def set_aside(self, name: str, df: DataFrame) -> int:
        """Write rejected rows under ``quarantine``, then report and return their count."""
        count = self.table(f"quarantine/{name}", df).count()
        self.report_counts(f"{name}_set_aside", {name: count})
        return count

    def load_records(self, name: str, records_df: DataFrame) -> DataFrame:
        """Write the valid records of a CSV scan to a table and quarantine the corrupt ones.

        The files are parsed a second time only if a quick count shows that records were dropped.
        If every record is corrupt, the column types must be wrong, so the job fails.
        """
        is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        valid_df = self.table(
            name, records_df.filter(~is_corrupt).drop(CORRUPT_RECORD_COLUMN)
        )
        total_count, valid_count = run_in_parallel(records_df.count, valid_df.count)
        # Spark only validates the columns that a query reads, so keep all columns here.
        corrupt_df = records_df.filter(is_corrupt & F.lit(valid_count < total_count))
        self.set_aside(name.removesuffix(".parquet"), corrupt_df)
        if total_count and not valid_count:
            raise ValueError(
                f"None of the {total_count} records for {name} fits the column types"
            )
        return valid_df

    def stage(
        self, name: str, input_paths: Sequence[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build a table, or reuse it if an earlier run completed it from the same inputs.

        The completion marker is written last and its name includes a fingerprint of the
        inputs, so a partially written or stale table is never reused.
        """
        fingerprint = "\n".join(
            files.get_path_fingerprint(self.spark, path) for path in input_paths
        )
        marker = f"{self.path(name)}/_FINISHED_{hashlib.sha256(fingerprint.encode()).hexdigest()[:24]}"
        if files.exists(self.spark, marker):
            log.info("Reusing the finished stage %s", name)
            return self.read(name)
        result_df = self.table(name, build())
        files.touch(self.spark, marker)
        return result_df
