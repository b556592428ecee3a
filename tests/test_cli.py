"""Tests for the command-line interface."""

from tests.support import read_csv_report, write_input_table
from tilth.cli import discover_jobs, main


def test_shortlist_option_runs_and_saves_a_single_shortlist(spark, small, out):
    assert (
        main(
            [
                "crop_shortlists",
                "--data-dir",
                small,
                "--shortlist",
                "top_potassium",
                "--result",
                f"{out}.csv",
            ]
        )
        == 0
    )
    assert read_csv_report(f"{out}.csv").shortlist.tolist() == ["top_potassium"] * 5
    assert (
        spark.sql("SELECT count(DISTINCT label) FROM crops").first()[0]
        == spark.table("crop_requirements").count()
    )


def test_numeric_options_are_passed_to_the_job(spark, small, out):
    assert (
        main(["similar_crops", "--data-dir", small, "--count", "2", "--result", out])
        == 0
    )
    assert spark.read.parquet(out).selectExpr("max(place)").first()[0] == 2


def test_user_id_option_filters_to_one_user(spark, odd, capsys):
    assert (
        main(["user_history_summary", "--data-dir", odd, "--user-id", "farmer 3"]) == 0
    )
    stdout = capsys.readouterr().out
    assert "farmer 3" in stdout and "GUEST" not in stdout


def test_failures_exit_nonzero_with_an_error_message(spark, small, tmp_path, capsys):
    assert (
        main(
            [
                "train_neighbor_model",
                "--data-dir",
                write_input_table(tmp_path, "crop_ratings", []),
            ]
        )
        == 1
    )
    assert main(["crop_shortlists", "--data-dir", small, "--shortlist", "tasty"]) == 1
    assert main(["sample_overview", "--data-dir", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert (
        "20 are missing" in stderr
        and "Unknown shortlist" in stderr
        and "soil_samples.parquet" in stderr
    )


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
