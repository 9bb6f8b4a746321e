"""Compare boosting runs that share data passes with independently trained runs."""

from tablewright.ml import boosting
from tablewright.ml.histograms import BinnedRows
from tablewright.ml.learners import Boosted
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_best
from tablewright.plans.credit.learning_curve import boosting_learning_curve
from tests.test_histograms import assert_same_model, make_training_set


def test_search_needs_no_more_passes_than_longest_trial(spark, monkeypatch):
    variants = [
        Boosted(2, 4, 0.1, 60),
        Boosted(9, 3, 0.2, 40, patience=9),
        Boosted(3, 1),
    ]
    training_set = make_training_set(spark, 1_500, "amount")
    original_totals = BinnedRows.totals
    passes = []
    monkeypatch.setattr(
        BinnedRows, "totals", lambda *args: passes.append(1) or original_totals(*args)
    )
    (shared_trainer,) = {variant.shared_work() for variant in variants}
    fitted_variants = shared_trainer.fit_variants(variants, training_set)
    assert 9 < len(passes) <= 9 * 3 + 1
    for variant, stages in zip(variants, fitted_variants, strict=True):
        assert_same_model(*stages, *variant.fit(training_set))


def runs_per_pass(monkeypatch):
    """Force the large-table code path and return a list that records the run count per pass."""
    original_totals = BinnedRows.totals
    run_counts = []
    monkeypatch.setattr(boosting, "_LEAST_TOTALLED_VALUES", 0)
    monkeypatch.setattr(
        BinnedRows,
        "totals",
        lambda *args: run_counts.append(len(args[1])) or original_totals(*args),
    )
    return run_counts


def test_candidate_depths_share_data_passes(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id", "id % 7 x", "id % 5 y", "id % 7 * (id % 5) amount"
    )
    task = Task(("id",), "amount", FeatureRoles(("x", "y")))
    run_counts = runs_per_pass(monkeypatch)
    candidates = [Boosted(3, depth) for depth in (1, 2, 3)]
    model, errors = fit_best(df, task, candidates, "mae")
    assert run_counts[0] == 3 and len(run_counts) <= 3 * 3 + 1
    assert list(errors) == candidates and min(errors, key=errors.get) == candidates[2]
    assert_same_model(
        model.stages[1], fit_best(df, task, candidates[2:], "mae")[0].stages[1]
    )


def test_learning_curves_share_data_passes(spark, small_data, monkeypatch):
    run_counts = runs_per_pass(monkeypatch)
    assert boosting_learning_curve(spark, small_data, trees=2).count() == 4 * 2
    assert run_counts[0] == 4 and len(run_counts) <= 2 * 3 + 1
