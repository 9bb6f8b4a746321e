"""Fit imputation, scaling, categorical encoding and PCA on training data, and encode features."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted, sql_double, sql_string_literal
from tablewright.ml.stages import Stage
from tablewright.operators.categories import collect_levels
from tablewright.operators.components import PrincipalComponents
from tablewright.operators.linear_summary import summarise
from tablewright.operators.quantiles import quantile_points
from tablewright.operators.reshaping import melt
from tablewright.runtime import run_in_parallel


@dataclass(frozen=True)
class FeatureRoles:
    """Input columns grouped by how they are encoded.

    ``numeric`` columns are imputed and standardised. ``ordered`` columns are ordinal-encoded using
    the given levels, and ``categorical`` columns are one-hot encoded using the training levels.
    The ``compressed`` columns are jointly reduced to their top ``components`` by PCA.
    """

    numeric: tuple[str, ...] = ()
    ordered: Mapping[str, Sequence[str]] = field(default_factory=dict)
    categorical: tuple[str, ...] = ()
    compressed: tuple[str, ...] = ()
    components: int = 0

    @property
    def numbers(self) -> list[str]:
        """The numeric input columns."""
        return list(dict.fromkeys([*self.numeric, *self.compressed]))

    @property
    def texts(self) -> list[str]:
        """The string input columns."""
        return [*self.ordered, *self.categorical]

    def within(self, columns: Collection[str]) -> FeatureRoles:
        """Return these roles restricted to the given columns."""
        numeric, categorical, compressed = (
            tuple(name for name in names if name in columns)
            for names in (self.numeric, self.categorical, self.compressed)
        )
        ordered = {
            name: levels for name, levels in self.ordered.items() if name in columns
        }
        num_components = min(self.components, len(compressed))
        return FeatureRoles(numeric, ordered, categorical, compressed, num_components)


def _build_feature_sql(output: Mapping) -> str:
    if "terms" in output:
        return " + ".join(
            f"(coalesce(double({quoted(column)}), {sql_double(fill)}) - {sql_double(mean)})"
            f" * {sql_double(factor)}"
            for column, fill, mean, factor in output["terms"]
        )
    value_sql = (
        f"coalesce({quoted(output['column'])}, {sql_string_literal(output['fill'])})"
    )
    if "level" in output:
        return f"double({value_sql} = {sql_string_literal(output['level'])})"
    cases = " ".join(
        f"WHEN {sql_string_literal(level)} THEN {index}D"
        for index, level in enumerate(output["levels"])
    )
    return f"CASE {value_sql} {cases} ELSE raise_error('Unknown ordered level: ' || {value_sql}) END"


class FeatureEncoder(Stage):
    """Adds the encoded features as the array ``feature_values`` and the vector ``features``.

    Encoding is a single projection with no shuffle. An unseen category encodes to all zeros, and
    an unknown ordinal level raises an error.
    """

    @property
    def names(self) -> list[str]:
        """The names of the encoded features, in order."""
        return [output["name"] for output in self["outputs"]]

    @property
    def qualified_names(self) -> list[str]:
        """The feature names prefixed by role: ``num__``, ``pca__``, ``ord__`` or ``cat__``."""
        return [f"{output['role']}__{output['name']}" for output in self["outputs"]]

    @property
    def sources(self) -> list[list[str]]:
        """The source columns of each encoded feature."""
        return [
            (
                [term[0] for term in output["terms"]]
                if "terms" in output
                else [output["column"]]
            )
            for output in self["outputs"]
        ]

    @property
    def inputs(self) -> list[str]:
        """The distinct source columns across all features."""
        return list(dict.fromkeys(name for names in self.sources for name in names))

    def restricted(self, names: Collection[str]) -> FeatureEncoder:
        """Return an encoder for only the named features."""
        return FeatureEncoder(
            outputs=[spec for spec in self["outputs"] if spec["name"] in names]
        )

    def as_columns(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns and one column per encoded feature."""
        exprs = [
            f"{_build_feature_sql(spec)} AS {quoted(spec['name'])}"
            for spec in self["outputs"]
        ]
        return df.selectExpr(*map(quoted, keep), *exprs)

    def _transform(self, df: DataFrame) -> DataFrame:
        values = F.expr(f"array({', '.join(map(_build_feature_sql, self['outputs']))})")
        metadata = {"ml_attr": {"num_attrs": len(self["outputs"])}}
        vector = array_to_vector("feature_values").alias("features", metadata=metadata)
        return (
            df.drop("features").withColumn("feature_values", values).select("*", vector)
        )


@dataclass
class TrainingStatistics:
    """Input column statistics for one training set."""

    rows: DataFrame
    roles: FeatureRoles
    moments: dict[str, Row] = field(default_factory=dict)
    medians: dict[str, float] = field(default_factory=dict)
    levels: dict[str, Counter] = field(default_factory=lambda: defaultdict(Counter))

    def _term(
        self, name: str, fill: str, scaled: bool
    ) -> tuple[str, float, float, float]:
        """Return the name, fill value, and post-imputation mean and inverse standard deviation."""
        stats = self.moments.get(name)
        if stats is None or not stats.present:
            return name, 0.0, 0.0, 1.0
        if stats.least == stats.greatest:
            return name, stats.least, stats.least if scaled else 0.0, 1.0
        fill_value = stats.mean if fill == "mean" else self.medians[name]
        if not scaled:
            return name, fill_value, 0.0, 1.0
        coverage = stats.present / stats.rows
        delta = fill_value - stats.mean
        variance = coverage * stats.variance + coverage * (1 - coverage) * delta * delta
        return (
            name,
            fill_value,
            stats.mean + (1 - coverage) * delta,
            1 / (math.sqrt(variance) or 1.0),
        )

    def _numbers(self, names: Sequence[str], fill: str, scaled: bool) -> list[dict]:
        return [
            {"role": "num", "name": name, "terms": [self._term(name, fill, scaled)]}
            for name in names
        ]

    def _most_frequent(self, name: str) -> str | None:
        counts = self.levels[name]
        return min(counts, key=lambda level: (-counts[level], level), default=None)

    def components(self, fill: str = "median") -> PrincipalComponents:
        """Fit PCA on the imputed and standardised ``compressed`` columns."""
        names = self.roles.compressed
        scaler = FeatureEncoder(outputs=self._numbers(names, fill, True))
        return PrincipalComponents.of(summarise(scaler.as_columns(self.rows), names))

    def encoder(self, fill: str = "median", scaled: bool = True) -> FeatureEncoder:
        """Build an encoder with ``median`` or ``mean`` imputation. Tree models need no scaling."""
        if fill not in ("median", "mean"):
            raise ValueError(f"fill must be 'median' or 'mean', not {fill!r}")
        outputs = self._numbers(self.roles.numeric, fill, scaled)
        if self.roles.components:
            inputs = [self._term(name, fill, True) for name in self.roles.compressed]
            top_components = (
                self.components(fill).weights[: self.roles.components].tolist()
            )
            for rank, weights in enumerate(top_components, start=1):
                terms = [
                    (*term[:3], term[3] * weight)
                    for term, weight in zip(inputs, weights)
                ]
                outputs.append({"role": "pca", "name": f"pc{rank}", "terms": terms})
        for name, levels in self.roles.ordered.items():
            source = {"column": name, "fill": self._most_frequent(name) or levels[0]}
            outputs.append(
                {"role": "ord", "name": name, "levels": list(levels), **source}
            )
        for name in self.roles.categorical:
            source = {"column": name, "fill": self._most_frequent(name)}
            for level in sorted(self.levels[name]):
                outputs.append(
                    {"role": "cat", "name": f"{name}_{level}", "level": level, **source}
                )
        return FeatureEncoder(outputs=outputs)


def _pool_moments(partials: Sequence[Row]) -> Row:
    """Merge the moments of disjoint row sets into the moments of their union."""
    non_empty = [part for part in partials if part.present]
    count = sum(part.present for part in non_empty)
    mean = math.fsum(part.present / count * part.mean for part in non_empty)
    terms = [
        part.present / count * (part.variance + (part.mean - mean) ** 2)
        for part in non_empty
    ]
    return Row(
        rows=sum(part.rows for part in partials),
        present=count,
        mean=mean,
        variance=math.fsum(terms),
        least=min((part.least for part in non_empty), default=None),
        greatest=max((part.greatest for part in non_empty), default=None),
    )


def compute_training_statistics(
    df: DataFrame,
    roles: FeatureRoles,
    train_filters: Sequence[Column],
    medians: bool = True,
) -> list[TrainingStatistics]:
    """Compute statistics for overlapping training sets, one per filter, in shared passes.

    Values are aggregated once per combination of set memberships (once per fold in
    cross-validation), and only these partial aggregates are merged for each set.
    """
    flags = [F.when(condition, "1").otherwise("0") for condition in train_filters]
    tagged_df = df.withColumn("memberships", F.concat(*flags))
    group_cols = ["memberships", "feature"]
    numeric_df = melt(tagged_df, roles.numbers, ["memberships"])
    statistics = [
        TrainingStatistics(df.filter(condition), roles) for condition in train_filters
    ]

    def get_set_indices(memberships: str) -> list[int]:
        return [set_index for set_index, flag in enumerate(memberships) if flag == "1"]

    def compute_moments() -> None:
        moments_df = numeric_df.groupBy(*group_cols).agg(
            F.count("*").alias("rows"),
            F.count("value").alias("present"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        partials = defaultdict(list)
        for row in moments_df.collect():
            for set_index in get_set_indices(row.memberships):
                partials[set_index, row.feature].append(row)
        for (set_index, name), feature_partials in partials.items():
            statistics[set_index].moments[name] = _pool_moments(feature_partials)

    def compute_medians() -> None:
        for row in quantile_points(
            numeric_df, ["feature"], [0.5], len(statistics)
        ).collect():
            statistics[row.set_no].medians[row.feature] = row.quantile

    def count_levels() -> None:
        levels_df = melt(tagged_df, roles.texts, ["memberships"], "string").dropna()
        counts = collect_levels(
            levels_df.groupBy(*group_cols, "value").count(), len(statistics)
        )
        for memberships, name, level, count in counts:
            for set_index in get_set_indices(memberships):
                statistics[set_index].levels[name][level] += count

    steps = {
        compute_moments: roles.numbers,
        compute_medians: roles.numbers and medians,
        count_levels: roles.texts,
    }
    run_in_parallel(*[step for step, required in steps.items() if required])
    return statistics


def fit_encoder(
    df: DataFrame, roles: FeatureRoles, fill: str = "median", scaled: bool = True
) -> FeatureEncoder:
    """Fit a feature encoder on the given training data."""
    (statistics,) = compute_training_statistics(
        df, roles, [F.lit(True)], medians=fill == "median"
    )
    return statistics.encoder(fill, scaled)
