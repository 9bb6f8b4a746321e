"""Multi-column imputation of missing values using exact k-nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import quoted, sql_double
from tablewright.functions.random import seeded_hash, seeded_uniform
from tablewright.ml.stages import TableStage
from tablewright.operators.batches import matrix_to_list_array, stack_lists
from tablewright.operators.blocks import (
    BlockLayout,
    choose_block_size,
    cogroup_by_block,
)
from tablewright.operators.gap_search import (
    SKIP_SEARCH,
    DonorIndex,
    RegionStats,
    build_donor_layout,
    to_row_keys,
)
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import top_per_group
from tablewright.operators.reshaping import melt
from tablewright.runtime import materialize

# Maximum number of donor values to send to every task: 16 MiB of doubles.
SHARED_VALUES = 2**21

_VALUES_PER_SEARCH = 2**19
_SEARCH_RESULT_SCHEMA = "_spot array<bigint>, _fills array<double>, _values array<double>, _limits array<double>"


def _init_distance_bounds(rows: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(rows), np.inf, SKIP_SEARCH)


def _search_in_batches(
    rows: np.ndarray, search: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Search each distinct row once, in batches of bounded size."""
    _, unique_indices, inverse = np.unique(
        to_row_keys(rows), return_index=True, return_inverse=True
    )
    batches = np.array_split(
        unique_indices,
        math.ceil(len(unique_indices) * rows.shape[1] / _VALUES_PER_SEARCH),
    )
    return np.concatenate([search(rows[batch]) for batch in batches])[inverse]


def _compute_fills_and_bounds(
    donor_index: DonorIndex, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the k nearest donors and the k-th distance for each missing value."""
    neighbours, distances = donor_index.nearest(
        rows, bounds := _init_distance_bounds(rows)
    )
    fills = np.full(rows.shape, np.nan)
    missing = np.nonzero(np.isnan(rows))
    donor_values = donor_index.donors[neighbours[missing], missing[1][:, None]]
    found = distances[missing] < np.inf
    # Average the offsets from the first donor so that the mean of identical values is exact.
    offsets = (donor_values - donor_values[:, :1]).sum(axis=1, where=found)
    fills[missing] = donor_values[:, 0] + offsets / np.where(
        found[:, 0], found.sum(axis=1), np.nan
    )
    bounds[missing] = distances[*missing, -1]
    return fills, bounds


def _average_nearest_candidates(
    candidates: pa.Array, count: int, width: int
) -> pa.Array:
    """Average the ``count`` nearest candidate values for each row and column."""
    flattened = candidates.flatten()
    row_indices = np.repeat(np.arange(len(candidates)), candidates.value_lengths())
    cells = row_indices * width + flattened.field("place").to_numpy()
    sort_keys = {
        "cell": cells,
        "distance": flattened.field("distance"),
        "id": flattened.field("id"),
    }
    order = pc.sort_indices(
        pa.record_batch(sort_keys), [(key, "ascending") for key in sort_keys]
    ).to_numpy()
    cells = cells[order]
    values = flattened.field("value").to_numpy()[order]
    unique_cells, group_starts, group_ids, group_sizes = np.unique(
        cells, True, True, True
    )
    is_top_k = np.arange(len(cells)) - group_starts[group_ids] < count
    offsets = np.bincount(
        group_ids[is_top_k], (values - values[group_starts][group_ids])[is_top_k]
    )
    fills = np.full((len(candidates), width), np.nan)
    fills.flat[unique_cells] = values[group_starts] + offsets / np.minimum(
        group_sizes, count
    )
    return matrix_to_list_array(fills)


def _to_double_array(names: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def _hash_row_values(names: Sequence[str]) -> Column:
    """Return a 128-bit hash of a row's values and null positions."""
    return F.array(seeded_hash(names, "spot"), seeded_hash(names, "spot again"))


def _choose_donor_block_size(rows: int, width: int) -> int:
    """Choose a block size, up to 8x larger for narrow rows so that fewer lie near a boundary."""
    return max(
        choose_block_size(rows),
        min(choose_block_size(64 * rows), SHARED_VALUES // width),
    )


def _build_donor_index(
    donors: DataFrame, present: Sequence[int], rows: int
) -> tuple[dict, int]:
    """Return the index tables and rows per block for a donor set too large to send to every task.

    The sample includes donors for even the sparsest column, so it can bound every search.
    """
    sample_budget = SHARED_VALUES / 2 / len(present)
    col_indices = range(len(present))
    rate = min(1.0, sample_budget / rows)
    spark = donors.sparkSession
    rate_exprs = [
        f"IF(_values[{i}] IS NULL, 0, {sql_double(sample_budget / len(present) / max(count, 1))})"
        for i, count in enumerate(present)
    ]
    sample_df = materialize(
        donors.where(f"draw < greatest({sql_double(rate)}, {', '.join(rate_exprs)})")
    )
    uniform_sample = (
        sample_df.where(F.col("draw") < rate).toArrow().sort_by("draw")["_values"]
    )
    sample_matrix = (
        stack_lists(uniform_sample)
        if len(uniform_sample)
        else np.empty((0, len(present)))
    )
    layout = build_donor_layout(
        sample_matrix, rate, _choose_donor_block_size(rows, len(present))
    )
    block = layout.block(F.lit(0), F.col("_values"), F.col("draw")).alias("block")
    assigned_df = materialize(donors.select(block, "id", "_values"))
    stat_exprs = [
        F.expr(
            f"array({', '.join(f'{stat}(_values[{i}])' for i in col_indices)}) AS {stat}"
        )
        for stat in ("count", "min", "max")
    ]
    tables = {
        "sample": sample_df.drop("draw"),
        "donors": assigned_df,
        "layout": spark.createDataFrame(layout.to_arrow()),
        "blocks": materialize(
            assigned_df.groupBy("block").agg(F.count("*").alias("size"), *stat_exprs)
        ),
    }
    return tables, layout.block_rows


class KnnImputer(TableStage):
    """Adds ``<column>_filled``, imputing missing values with the mean of the exact nearest donors.

    Donors are training rows that have a value in the missing column and share another non-null
    column with the query row. Distance is the unscaled mean squared difference over the shared
    columns. Without donors, the fallback is the column's training mean, or 0. Imputed values are
    never used to impute others.

    A bounded sample of donors is sent to every task. If it contains all donors, no shuffle is
    needed. Otherwise, each distinct row is first searched in its own donor block, and is routed to
    other blocks only if they may contain a donor at least as close. Both strategies select the
    same donors.
    """

    _cells: DonorIndex | None = None

    @staticmethod
    def learn(
        rows: DataFrame, names: Sequence[str], count: int = 3, key: str = "draw"
    ) -> KnnImputer:
        """Fit the imputer with ``rows`` as donors, breaking distance ties by ascending ``key``."""
        mean = F.when(F.min("value") < F.max("value"), F.avg("value")).otherwise(
            F.min("value")
        )
        stats_df = (
            melt(rows, names)
            .groupBy("feature")
            .agg(F.count("*"), F.count("value"), mean)
        )
        column_stats = {name: stats for name, *stats in stats_df.collect()}
        (num_rows, *_), non_null_counts, means = zip(
            *[column_stats.get(name, (0, 0, 0)) for name in names]
        )
        state = {
            "columns": list(names),
            "count": count,
            "means": [value or 0.0 for value in means],
        }
        donor_cols = (F.col(key).alias("id"), _to_double_array(names).alias("_values"))
        if num_rows * len(names) <= SHARED_VALUES:
            return KnnImputer({"sample": rows.select(*donor_cols)}, **state)
        # Only the first `count` identical donors can be selected, so drop the rest to limit skew.
        hashed_df = rows.select(*donor_cols, _hash_row_values(names).alias("spot"))
        capped_df = top_per_group(hashed_df, ["spot"], ["id"], count)
        draw = seeded_uniform(["id"], "donors").alias("draw")
        donors = materialize(capped_df.select("id", "_values", draw))
        tables, block_rows = _build_donor_index(donors, non_null_counts, donors.count())
        return KnnImputer(tables, block_rows=block_rows, **state)

    @property
    def filled_names(self) -> list[str]:
        """The names of the imputed output columns."""
        return [f"{name}_filled" for name in self["columns"]]

    def _sample(self) -> DonorIndex:
        if self._cells is None:
            values = self.tables["sample"].toArrow().sort_by("id")["_values"]
            placeholder = np.full((1, len(self["columns"])), np.nan)
            self._cells = DonorIndex(
                stack_lists(values) if len(values) else placeholder, self["count"]
            )
        return self._cells

    def _layout(self) -> BlockLayout:
        return BlockLayout.from_arrow(
            self.tables["layout"].toArrow(), self["block_rows"]
        )

    def _regions(self) -> RegionStats:
        layout = self._layout()
        blocks = self.tables["blocks"].toArrow()
        stats = (stack_lists(blocks[name]) for name in ("count", "min", "max"))
        return RegionStats.of(
            layout, blocks["block"].to_numpy(), blocks["size"].to_numpy(), *stats
        )

    def _fills_from_sample(self) -> Column:
        sample_index = self._sample()

        def compute_fills(rows: np.ndarray) -> np.ndarray:
            return _compute_fills_and_bounds(sample_index, rows)[0]

        def impute(values: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                _search_in_batches(stack_lists(values), compute_fills)
            )

        return F.arrow_udf(impute, "array<double>")(_to_double_array(self["columns"]))

    def _spots(self, rows: DataFrame) -> DataFrame:
        names = self["columns"]
        has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in names)
        # The spark_partition_id() term stops Spark from propagating the constraint to every subset
        # of computed columns, which doubles driver time and memory with each such column.
        incomplete_df = rows.where(f"{has_null} OR spark_partition_id() < 0")
        distinct_df = incomplete_df.select(*map(quoted, names)).distinct()
        return distinct_df.select(
            _hash_row_values(names).alias("_spot"),
            _to_double_array(names).alias("_values"),
        )

    def _search_at_home(self, rows: DataFrame) -> DataFrame:
        """Search each distinct incomplete row in its own block, setting ``_fills`` if resolved.

        Unresolved rows keep their ``_values`` and get this block's distance bounds in ``_limits``.
        The few donors missing a discriminative column can be close to any row, so the smallest
        blocks, totalling up to a quarter of a full block, are included in every search.
        """
        regions, count = self._regions(), self["count"]
        block_sizes = regions.sizes[len(regions.layout.nodes) :]
        small_blocks = block_sizes.argsort()[
            np.sort(block_sizes).cumsum() <= self["block_rows"] / 4
        ].tolist()
        all_blocks = F.sequence(F.lit(0), F.lit(len(block_sizes) - 1))
        target_blocks = F.when(F.col("block").isin(small_blocks), all_blocks).otherwise(
            F.array("block")
        )
        donors = self.tables["donors"].withColumn("block", F.explode(target_blocks))
        schema = StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
        batch_size = _VALUES_PER_SEARCH // len(self["columns"])
        arrow_schema = to_arrow_schema(schema)

        def search_batch(queries: pa.Table, donor_index: DonorIndex | None) -> pa.Table:
            values = stack_lists(queries["_values"])
            local_block = queries["block"][0].as_py()
            fallback = (values, _init_distance_bounds(values))
            fills, bounds = (
                _compute_fills_and_bounds(donor_index, values)
                if donor_index
                else fallback
            )
            is_unresolved = np.zeros(len(values), bool)
            for block, row_indices in regions.visits(values, bounds):
                is_unresolved[row_indices] |= (
                    block != local_block and block not in small_blocks
                )
            columns = [
                matrix_to_list_array(matrix).take(
                    pa.array(np.arange(len(values)), mask=is_null)
                )
                for matrix, is_null in (
                    (fills, is_unresolved),
                    (values, ~is_unresolved),
                    (bounds, ~is_unresolved),
                )
            ]
            return pa.table([queries["_spot"], *columns], arrow_schema.names).cast(
                arrow_schema
            )

        def search_block(queries: pa.Table, block_donors: pa.Table) -> pa.Table:
            donor_values = block_donors.sort_by("id")["_values"]
            donor_index = (
                DonorIndex(stack_lists(donor_values), count)
                if len(donor_values)
                else None
            )
            starts = range(0, len(queries), batch_size)
            return pa.concat_tables(
                search_batch(queries.slice(start, batch_size), donor_index)
                for start in starts
            )

        block_col = regions.layout.block(
            F.lit(0), F.col("_values"), seeded_uniform(["_spot"], "home")
        )
        queries_df = materialize(self._spots(rows).withColumn("block", block_col))
        return cogroup_by_block(
            queries_df, donors, regions.layout, search_block, schema
        )

    def visits(self, rows: DataFrame) -> DataFrame:
        """Return each distinct incomplete row once per ``block`` that may contain a nearest donor.

        Rows already searched in their own block carry distance bounds in ``_limits``. Bounds that
        are still infinite are tightened using the donor sample.
        """
        sample_index = self._sample()
        regions = self._regions()

        def compute_bounds(values: np.ndarray) -> np.ndarray:
            return _compute_fills_and_bounds(sample_index, values)[1]

        def route_to_blocks(value_lists: pa.Array, known_bounds: pa.Array) -> pa.Array:
            values = stack_lists(value_lists)
            routes = [[] for _ in range(len(value_lists))]
            bounds = np.minimum(
                stack_lists(known_bounds), _init_distance_bounds(values)
            )
            if len(unbounded := np.flatnonzero((bounds == np.inf).any(axis=1))):
                bounds[unbounded] = np.minimum(
                    bounds[unbounded],
                    _search_in_batches(values[unbounded], compute_bounds),
                )
            for block, row_indices in regions.visits(values, bounds):
                for row in row_indices.tolist():
                    routes[row].append(block)
            fields = [
                matrix_to_list_array(bounds),
                pa.array(routes, pa.list_(pa.int64())),
            ]
            return pa.StructArray.from_arrays(fields, ["limits", "blocks"])

        if "_limits" not in rows.columns:
            rows = self._spots(rows).withColumn("_limits", F.array(F.lit(math.inf)))
        route_udf = F.arrow_udf(
            route_to_blocks, "limits array<double>, blocks array<bigint>"
        )
        route = route_udf("_values", "_limits").alias("route")
        routed_df = materialize(rows.select("_spot", "_values", route))
        block = F.explode("route.blocks").alias("block")
        return routed_df.select("_spot", "_values", "route.limits", block)

    def offers(self, rows: DataFrame) -> DataFrame:
        """Return the nearest candidate donors (``offers``) per query row and block with a match."""
        count = self["count"]
        donors = self.tables["donors"]
        id_type = donors.schema["id"].dataType.simpleString()
        candidate_type = (
            f"struct<place int, distance double, value double, id {id_type}>"
        )
        schema = StructType.fromDDL(
            f"_spot array<bigint>, offers array<{candidate_type}>"
        )
        arrow_schema = to_arrow_schema(schema)
        batch_size = _VALUES_PER_SEARCH // len(self["columns"])

        def search_block(queries: pa.Table, block_donors: pa.Table) -> pa.Table:
            block_donors = block_donors.sort_by("id")
            results = []
            donor_index = DonorIndex(stack_lists(block_donors["_values"]), count)
            ids = block_donors["id"].combine_chunks()
            for batch in (
                queries.slice(start, batch_size)
                for start in range(0, len(queries), batch_size)
            ):
                neighbours, distances = donor_index.nearest(
                    *map(stack_lists, (batch["_values"], batch["limits"]))
                )
                row_indices, col_indices, _ = matches = np.nonzero(distances < np.inf)
                fields = [
                    col_indices,
                    distances[matches],
                    donor_index.donors[neighbours[matches], col_indices],
                    ids.take(neighbours[matches]),
                ]
                candidates = pa.StructArray.from_arrays(
                    fields, ["place", "distance", "value", "id"]
                )
                matched_rows, offsets = np.unique(row_indices, return_index=True)
                candidate_lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(row_indices)), candidates
                )
                columns = [batch["_spot"].take(matched_rows), candidate_lists]
                results.append(
                    pa.table(columns, names=arrow_schema.names).cast(arrow_schema)
                )
            return pa.concat_tables(results)

        return cogroup_by_block(
            self.visits(rows), donors, self._layout(), search_block, schema
        )

    def _fills_from_blocks(self, rows: DataFrame) -> DataFrame:
        count, width = self["count"], len(self["columns"])

        def average_nearest(candidates: pa.Array) -> pa.Array:
            return _average_nearest_candidates(candidates, count, width)

        all_candidates = F.flatten(F.collect_list("offers")).alias("offers")
        fills = F.arrow_udf(average_nearest, "array<double>")("offers").alias("_fills")
        local_results_df = materialize(self._search_at_home(rows))
        resolved_df = local_results_df.where("_fills IS NOT NULL").select(
            "_spot", "_fills"
        )
        candidates_df = (
            self.offers(local_results_df.where("_fills IS NULL"))
            .groupBy("_spot")
            .agg(all_candidates)
        )
        return resolved_df.union(candidates_df.select("_spot", fills))

    def _transform(self, rows: DataFrame) -> DataFrame:
        rows = rows.drop(*self.filled_names)
        names = self["columns"]
        if "donors" in self.tables:
            hashed_df = rows.withColumn("_spot", _hash_row_values(names))
            with_fills_df = join_lookup(
                hashed_df, self._fills_from_blocks(rows), ["_spot"]
            )
        else:
            with_fills_df = rows.withColumn("_fills", self._fills_from_sample())
        output_exprs = [
            f"coalesce(double({quoted(name)}), _fills[{i}], {sql_double(mean)}) AS {quoted(output_name)}"
            for i, (name, output_name, mean) in enumerate(
                zip(names, self.filled_names, self["means"])
            )
        ]
        return with_fills_df.selectExpr(*map(quoted, rows.columns), *output_exprs)
