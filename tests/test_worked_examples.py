"""Compare statistics on small tables with hand-calculated values."""

import math

import pytest
from tablewright.operators.distributions import box_stats, kernel_density
from tablewright.runtime import create_small_dataframe


def test_kernel_density_at_midpoint_of_two_values(spark):
    values_df = create_small_dataframe(
        spark, [("a", -1.0), ("a", 1.0)], "kind string, value double"
    )
    bandwidth = math.sqrt(2) * 2**-0.2
    density = math.exp(-0.5 / bandwidth**2) / (bandwidth * math.sqrt(2 * math.pi))
    actual = kernel_density(values_df, ["kind"], [0.0]).first()
    assert (actual.bandwidth, actual.density) == pytest.approx((bandwidth, density))


def test_box_stats_with_one_outlier(spark):
    value_counts = [("a", 1.0, 1), ("a", 2.0, 2), ("a", 4.0, 1), ("a", 21.0, 1)]
    stats_df = box_stats(
        create_small_dataframe(
            spark, value_counts, "kind string, value double, rows long"
        ),
        ["kind"],
    )
    assert stats_df.first() == ("a", 5, 6, 2, 2, 4, 1, 4, 1)
