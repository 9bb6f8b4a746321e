"""P-values of test statistics, computed with the Apache Commons Math library bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column

MIN_REPORTED_P_VALUE = 1e-12
SIGNIFICANCE_LEVEL = 0.05
STAR_LEVELS = (0.05, 0.01, 0.001)


def _p_value(class_name: str, method: str, *arguments: Column) -> Column:
    raw_result = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *[
            F.coalesce(argument.cast("double"), F.lit(float("nan")))
            for argument in arguments
        ],
    )
    p_value = F.nanvl(raw_result.cast("double"), F.lit(None))
    return F.when(p_value < MIN_REPORTED_P_VALUE, 0.0).otherwise(p_value)


def f_test_p_value(
    statistic: ColumnOrName, between_dof: Column, within_dof: Column
) -> Column:
    """Return the upper-tail p-value under the F distribution."""
    x = F.try_divide(within_dof, within_dof + between_dof * as_column(statistic))
    return _p_value("Beta", "regularizedBeta", x, within_dof / 2, between_dof / 2)


def t_test_p_value(statistic: ColumnOrName, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return f_test_p_value(as_column(statistic) ** 2, F.lit(1), dof)


def chi_squared_p_value(statistic: ColumnOrName, dof: Column) -> Column:
    """Return the upper-tail p-value under the chi-squared distribution."""
    return _p_value("Gamma", "regularizedGammaQ", dof / 2, as_column(statistic) / 2)


def z_test_p_value(statistic: ColumnOrName) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return chi_squared_p_value(as_column(statistic) ** 2, F.lit(1))


def significance_stars(p_value: ColumnOrName) -> Column:
    """Return one ``*`` for each level in ``STAR_LEVELS`` that the p-value does not exceed."""
    p_value = as_column(p_value)
    return F.repeat(
        F.lit("*"), sum((p_value <= level).cast("int") for level in STAR_LEVELS)
    )
