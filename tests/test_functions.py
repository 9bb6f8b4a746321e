"""Edge-case tests for the column functions."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tablewright.functions import columns, json, numeric, random, tails, text, xml
from tests.support import evaluate_column, student_p_value

NAN, INF = math.nan, math.inf


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = evaluate_column(
        spark, numeric.finite("x"), "x double", [1.5, NAN, INF, -INF, None]
    )
    assert values == [1.5, None, None, None, None]


def test_safe_ratio_never_fails_or_overflows(spark):
    rows = [(1.0, 4.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0), (1e300, 1e-300)]
    ratios = evaluate_column(
        spark, numeric.safe_ratio("a", "b"), "a double, b double", rows
    )
    assert ratios == [0.25, None, None, None, None]


def test_rounding_matches_numpy(spark):
    values = (np.arange(-500, 500) / 200).tolist()
    rounded = evaluate_column(
        spark, numeric.round_half_even("x", 2), "x double", values
    )
    assert rounded == np.round(values, 2).tolist()


def test_percent_rounds_exact_quotient_half_to_even(spark):
    rows = [(1, 2000), (3, 2000), (1401, 2000), (1, 3), (0, 0)]
    percent = numeric.rounded_percent("part", "whole")
    assert evaluate_column(spark, percent, "part long, whole long", rows) == [
        0,
        0.2,
        70,
        33.3,
        None,
    ]


def test_bucket_edges_are_inclusive(spark):
    bucket = numeric.bucketize("days", (0, 30, 60, 90, 120))
    days = [0, 1, 30, 31, 120, 121, None]
    assert evaluate_column(spark, bucket, "days int", days) == [0, 1, 1, 2, 4, 5, None]


@pytest.mark.parametrize("on_null", [None, 0, 1])
def test_indicator_handles_null_condition(spark, on_null):
    flag = numeric.indicator(F.col("x") > 0, on_null)
    assert evaluate_column(spark, flag, "x int", [1, 0, None]) == [1, 0, on_null]


def test_combine_columns_propagates_nulls_and_row_aggregates_skip_them(spark):
    cols = ["a", "b.c"]
    rows = [(2.0, 3.0), (2.0, None), (None, None)]
    results = F.array(
        *[
            numeric.combine_columns(cols, operation)
            for operation in ("sum", "sum_of_squares", "product", "difference")
        ],
        numeric.row_sum(cols),
        numeric.row_mean(cols),
    )
    assert evaluate_column(spark, results, "a double, `b.c` double", rows) == [
        [5, 13, 6, -1, 5, 2.5],
        [None, None, None, None, 2, 2],
        [None, None, None, None, 0, None],
    ]


def test_only_dates_below_floor_are_imputed(spark):
    rows = [(-10950, -5), (-10951, -5), (-40000, -30000), (-40000, None), (None, -5)]
    imputed = evaluate_column(
        spark, numeric.impute_below_floor("a", "b", -10950), "a int, b int", rows
    )
    assert imputed == [-10950, -5, -30000, -40000, None]


def test_unmapped_values_are_nulled_by_map_values_and_kept_by_recode(spark):
    results = F.array(
        text.map_values("x", {"Y": "yes"}),
        text.recode("x", {"flag": ["Y", "N"]}, ["Trade"]),
    )
    assert evaluate_column(
        spark, results, "x string", ["Y", "y", "Trade: type 1", None]
    ) == [
        ["yes", "flag"],
        [None, "y"],
        [None, "Trade"],
        [None, None],
    ]


def test_ordinal_encode_raises_on_unknown_level(spark):
    encoded = text.ordinal_encode("x", ["low", "high"])
    assert evaluate_column(spark, encoded, "x string", ["high", "low", None]) == [
        1,
        0,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Unknown ordered level: medium"):
        evaluate_column(spark, encoded, "x string", ["medium"])


def test_parse_percent(spark):
    expected = {"10.5%": 10.5, " 12.5 %": 12.5, "-1%": -1, "18": 18}
    expected |= dict.fromkeys(["1,250%", "n/a", "", "1e3%", "NaN", "5\n", None])
    parsed = evaluate_column(spark, text.parse_percent("x"), "x string", expected)
    assert parsed == list(expected.values())


@pytest.mark.parametrize(
    ("pattern", "good", "bad"),
    [
        (
            "MMM-yyyy",
            "Mar-2019",
            ["mar-2019", "MAR-2019", "March-2019", "Mar-19", " Mar-2019"],
        ),
        (
            "yyyy-MM-dd",
            "2019-03-27",
            ["2019-02-30", "2019-3-27", "27/03/2019", "2019-03-27 "],
        ),
        ("dd/MM/yyyy", "27/03/2019", ["30/02/2019", "2019-03-27"]),
    ],
)
def test_date_parts_requires_valid_date_in_exact_format(spark, pattern, good, bad):
    parts = evaluate_column(
        spark, text.date_parts("x", pattern), "x string", [good, *bad, None]
    )
    assert [tuple(part) for part in parts] == [
        (2019, 3),
        *[(None, None)] * (len(bad) + 1),
    ]


def test_labels_become_unique_identifiers():
    labels = ["Type: A", "type a", "TYPE-A", "id"]
    assert columns.make_unique_names(labels, ["ID"]) == [
        "type_a",
        "type_a_2",
        "type_a_3",
        "id_2",
    ]


def test_sql_string_literal_round_trips_special_characters(spark):
    raw_text = "it's \\ ${spark.app.name} \n é 🙂"
    assert (
        spark.range(1).selectExpr(columns.sql_string_literal(raw_text)).first()[0]
        == raw_text
    )


def test_tail_probabilities_match_known_values(spark):
    p_values = F.array(
        tails.t_test_p_value("x", F.lit(7)),
        tails.z_test_p_value("x"),
        tails.chi_squared_p_value("x", F.lit(2)),
        tails.f_test_p_value("x", F.lit(2), F.lit(10)),
    )
    moderate, extreme, missing = evaluate_column(
        spark, p_values, "x double", [2.0, 1e6, None]
    )
    expected = [student_p_value(2, 7), math.erfc(math.sqrt(2)), math.exp(-1), 1.4**-5]
    assert moderate == pytest.approx(expected, rel=1e-9)
    assert (extreme, missing) == ([0] * 4, [None] * 4)


def test_significance_star_thresholds_are_inclusive(spark):
    p_values = [0.051, 0.05, 0.01, 0.001, None]
    stars = evaluate_column(spark, tails.significance_stars("p"), "p double", p_values)
    assert stars == ["", "*", "**", "***", None]


@pytest.mark.parametrize("mean", [0.3, 4.0, 150.0, 5000.0])
def test_seeded_poisson_has_expected_mean_and_variance(spark, mean):
    counts = spark.range(20_000).select(
        random.seeded_poisson(F.lit(mean), ["id"], 1).alias("n")
    )
    sample_mean, variance = counts.agg(F.avg("n"), F.var_pop("n")).first()
    assert sample_mean == pytest.approx(mean, abs=4 * math.sqrt(mean / 20_000))
    assert variance == pytest.approx(mean, rel=0.06)


def test_seeded_hash_depends_on_null_position_in_composite_key(spark):
    rows = [(1, None), (None, 1)]
    first, second = evaluate_column(
        spark, random.seeded_hash(["a", "b"], 1), "a int, b int", rows
    )
    assert first != second


def test_derived_random_streams_are_uniform_and_independent():
    draws = np.arange(50_000) / 50_000
    first = random.derive_uniform_draws(draws, 0)
    second = random.derive_uniform_draws(draws, 1)
    assert np.abs(np.sort(first) - draws).max() < 0.01
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
    assert random.bootstrap_counts(draws, 3).mean() == pytest.approx(1, abs=0.02)


def test_xml_elements_are_counted_at_any_depth(spark):
    # The malformed documents are synthetic test data.
    expected = {
        "<r><v><team>7</team></v><v><x><team a='1'>7</team></x></v><team>8</team></r>": 2,
        "<r><team> 7</team><team>07</team><!-- <team>7</team> --><team/></r>": 0,
        "<r/>": 0,
        "<r><team>7</team>": None,
        "": None,
        None: None,
    }
    count = xml.count_matching_texts(xml.xml_texts("x", ["team"])["team"], F.lit(7))
    assert evaluate_column(spark, count, "x string", expected) == list(
        expected.values()
    )


def test_xml_mean_skips_non_integer_values(spark):
    documents = [
        "<r><p> 40\n</p><p>51</p><p>4.5</p><p>n/a</p><p/></r>",
        "<r><p>x</p></r>",
        None,
    ]
    mean = xml.mean_of_integer_texts(xml.xml_texts("x", ["p"])["p"])
    assert evaluate_column(spark, mean, "x string", documents) == [45.5, None, None]


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"seal": {"x": 1}}',
    ]
    # These invalid payloads are synthetic test data.
    invalid = [
        "",
        "null",
        "5",
        '"{}"',
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{"a": NaN}',
        None,
    ]
    invalid += [
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "x',
        '{"a": [1',
        '{"a":',
        '{"a": "\t"}',
    ]
    actual = evaluate_column(
        spark, json.is_json_object("x"), "x string", valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_xml_texts_handles_namespaces_and_prefixed_attributes(spark):
    documents = ['<a xmlns="u"><team>7</team></a>', '<a><team x:k="1">7</team></a>']
    teams = xml.xml_texts("cell", ["team"]).team
    assert evaluate_column(spark, teams, "cell string", documents) == [["7"], ["7"]]
