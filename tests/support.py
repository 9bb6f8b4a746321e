"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.runtime import create_small_dataframe

# Per table: the non-nullable columns, and whether the first column is a unique key.
TABLE_CONSTRAINTS = {
    "applications": ("sk_id_curr", True),
    "bureau": ("sk_id_bureau sk_id_curr", True),
    "bureau_balance": ("sk_id_bureau months_balance", False),
    "previous_application": ("sk_id_prev sk_id_curr", True),
    "pos_cash_balance": ("sk_id_prev sk_id_curr months_balance", False),
    "credit_card_balance": ("sk_id_prev sk_id_curr months_balance", False),
    "installments_payments": ("sk_id_prev sk_id_curr num_instalment_number", False),
    "accepted_loans": ("id", True),
    "rejected_loans": ("", False),
    "football_matches": (
        "match_api_id home_team_api_id away_team_api_id country league season"
        " home_team_goal away_team_goal",
        True,
    ),
    "player_seasons": ("player_api_id season", False),
    "scoring_requests": ("request_id received_at service body", False),
    "embeddings": ("vec_id", True),
}
SKEWED_KEY_COLUMNS = {
    "bureau": "sk_id_curr",
    "bureau_balance": "sk_id_bureau",
    "previous_application": "sk_id_curr",
    "pos_cash_balance": "sk_id_prev",
    "credit_card_balance": "sk_id_prev",
    "installments_payments": "sk_id_prev",
    "football_matches": "home_team_api_id",
}


def write_dirty_copy(source: Path, target: Path) -> None:
    """Write a multi-file copy of each table with skew, nulls, non-finite values and duplicates.

    The copies still satisfy ``TABLE_CONSTRAINTS``.
    """
    rng = np.random.default_rng(7)
    for name, (non_null_columns, has_unique_key) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source / f"{name}.parquet").combine_chunks()
        row_count = len(table)
        for column_index, field in enumerate(table.schema):
            values = table[field.name]
            draws = rng.random(row_count)
            if field.name == SKEWED_KEY_COLUMNS.get(name):
                values = pc.if_else(draws < 1 / 3, values[row_count // 2], values)
            if field.name not in non_null_columns.split():
                values = pc.if_else(draws < 0.01, pa.scalar(None, field.type), values)
            if pa.types.is_float64(field.type):
                non_finite_values = rng.choice([np.nan, np.inf, -np.inf], row_count)
                values = pc.if_else(draws > 0.99, non_finite_values, values)
            table = table.set_column(column_index, field.name, values)
        duplicate_indices = rng.integers(
            0, row_count, 0 if has_unique_key else row_count // 20
        )
        shuffled_indices = rng.permutation(
            np.append(np.arange(row_count), duplicate_indices)
        )
        (target / f"{name}.parquet").mkdir()
        for part_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(
                table.take(row_indices),
                target / f"{name}.parquet" / f"part-{part_index}.parquet",
            )


def write_rows(
    output_dir: Path, reference_dir: str, name: str, rows: list[dict]
) -> None:
    """Write rows using the table's schema from ``reference_dir``; omitted fields are null."""
    schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Load a raw table into pandas, replacing missing and infinite numbers with NaN."""
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    float_columns = pdf.select_dtypes("float")
    return pdf.assign(**float_columns.where(np.isfinite(float_columns)))


def read_csv_folder(folder: Path, **options: object) -> pd.DataFrame:
    """Read and concatenate the part files of a CSV output in filename order."""
    parts = [
        pd.read_csv(path, **options) for path in sorted(Path(folder).glob("part-*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)


def read_report(output_dir: Path, name: str) -> pd.DataFrame:
    """Read the named report from a job's output directory."""
    return read_csv_folder(Path(output_dir) / "reports" / f"{name}.csv")


def read_counts(output_dir: Path, name: str) -> dict[str, int]:
    """Read a job's report as a mapping from label to count."""
    return dict(read_report(output_dir, name).values)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    exact_columns = [name for name in pdf if pdf[name].dtype != float]
    rounded = pdf.assign(**pdf.drop(columns=exact_columns).astype("float32").round(4))
    return pdf.loc[
        rounded.sort_values([*exact_columns, *pdf.columns.drop(exact_columns)]).index
    ]


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order.

    Column types are also checked when comparing a Spark DataFrame with an Arrow table.
    """
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
        if isinstance(expected, pa.Table):
            assert actual.schema.names == expected.schema.names
            assert actual.schema.types == expected.schema.types
        actual = actual.to_pandas()
    if isinstance(expected, pa.Table):
        expected = expected.to_pandas()
    assert (list(actual), len(actual)) == (list(expected), len(expected))
    actual = _sort_rows(actual.reset_index(drop=True))
    expected = _sort_rows(expected.reset_index(drop=True).astype(actual.dtypes))
    for name in actual:
        actual_values = actual[name]
        expected_values = expected[name]
        assert actual_values.isna().tolist() == expected_values.isna().tolist(), name
        if actual_values.dtype == float:
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert (
                actual_values.dropna().tolist() == expected_values.dropna().tolist()
            ), name


def roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    """Compute ROC AUC from ranks, as the fraction of correctly ordered positive-negative pairs."""
    is_positive = np.asarray(is_positive, bool)
    ranks = pd.Series(np.asarray(score)).rank()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def balanced_accuracy(labels: pd.Series, predictions: pd.Series) -> float:
    """Compute balanced accuracy as the mean per-class recall."""
    return (labels == predictions).groupby(labels).mean().mean()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def evaluate_column(
    spark: SparkSession, column: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate a column expression for each row; single-field rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(column)
        .collect()
    ]


def student_p_value(t: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by numerical integration, or 0 below about 1e-12."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    start = math.atan(abs(t) / math.sqrt(dof))
    width = min(math.pi / 2 - start, 12 / math.sqrt(dof))
    area = weights @ np.cos(start + width * (nodes + 1) / 2) ** (dof - 1) * width
    tail = area * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    return tail / math.sqrt(math.pi) if tail > 1e-12 else 0.0


def standardised(pdf: pd.DataFrame) -> pd.DataFrame:
    """Convert each column to z-scores using the population standard deviation."""
    return (pdf - pdf.mean()) / pdf.std(ddof=0).replace(0, 1)


def add_intercept(pdf: pd.DataFrame) -> np.ndarray:
    """Return a design matrix with a leading column of ones."""
    return np.column_stack([np.ones(len(pdf)), pdf])
