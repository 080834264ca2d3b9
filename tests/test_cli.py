"""Tests for the command-line interface."""

import datetime

import pytest

from idweave import cli
from idweave.catalog import JOBS
from idweave.sources.outputs import OutputFolder


def test_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_report_applies_options_and_is_published_under_job_name(
    spark, sample_data, tmp_path
):
    path_args = ["--input", str(sample_data / "sf0.001"), "--output", str(tmp_path)]
    assert cli.main(["address_as_of", *path_args, "--days", "2019-06-30"]) == 0
    report_df = OutputFolder(spark, str(tmp_path)).current().read("address_as_of")
    assert report_df.select("as_of").distinct().collect() == [
        (datetime.date(2019, 6, 30),)
    ]


def test_failed_job_returns_nonzero_exit_code_and_publishes_nothing(spark, tmp_path):
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    assert cli.main(["patient_master_csv", *path_args]) == 1
    assert OutputFolder(spark, str(tmp_path)).runs() == []


def test_input_and_output_arguments_are_required():
    with pytest.raises(SystemExit):
        cli.main(["patient_master", "--input", "tables"])
