"""Test running jobs by name from the command line."""

import pandas as pd

from tablewright.__main__ import build_parser, main
from tablewright.catalog import discover_jobs


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert len(discover_jobs()) > 100
    assert all(name in help_text for name in discover_jobs())


def test_job_parameters_become_typed_options():
    arguments = build_parser().parse_args(
        ["loan_feature_matrix", "tables", "--no-scaled"]
    )
    assert (arguments.data_dir, arguments.scaled, arguments.output_dir) == (
        "tables",
        False,
        None,
    )
    assert (
        build_parser().parse_args(["stratified_folds", "tables", "--folds", "3"]).folds
        == 3
    )


def test_job_prints_and_saves_result(spark, tiny_data, tmp_path, capsys):
    main(["league_goal_ranking", tiny_data, "--save", str(tmp_path / "ranking")])
    assert "goals_per_match" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "ranking")["goal_rank"].min() == 1
