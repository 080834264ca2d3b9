"""Tests for reading input folders and publishing runs."""

import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from idweave import model
from idweave.sources import csv_files, filesystem, scratch
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, PublicationError
from tests.support import assert_same_table, to_multiset


def test_extract_is_read_by_header_and_missing_columns_are_null(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(
        'prenoms,ipp,ward,\n"[""Ilve"",""Oda""]",007, 3,\n'
    )
    patients_df = InputFolder(spark, str(tmp_path)).patients
    assert set(patients_df.columns) == {*model.SOURCE_COLUMNS[model.PATIENTS], "ward"}
    assert {dtype for _, dtype in patients_df.dtypes} == {"string"}
    assert patients_df.select("ipp", "prenoms", "ward", "sexe").collect() == [
        ("007", '["Ilve","Oda"]', " 3", None)
    ]


def test_read_extract_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("ipp,sexe\n1,F\n")
    (tmp_path / "two.csv").write_text("sexe,ipp\nF,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_extract(spark, str(tmp_path)).collect()


def test_csv_export_round_trips(spark, tmp_path):
    values = [
        " padded ",
        'a"b',
        '"',
        "a,b",
        "a\\",
        '\\"',
        "#a",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "NULL",
    ]
    values += ["\tÉ😀", "a\x00b", " ", '""', "first", None]
    table = pa.table({"first": values, "second": values[::-1]})
    df = spark.createDataFrame(table)
    csv_files.write_export(df, str(tmp_path / "out"))
    assert_same_table(
        csv_files.read_export(spark, str(tmp_path / "out"), df.schema), table
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="adresses"):
        InputFolder(spark, str(tmp_path)).table(model.ADDRESSES)


def test_landing_folder_is_read_as_files_table(spark, tmp_path):
    batch_dir = tmp_path / "extract_files" / "north" / "20250103070540"
    batch_dir.mkdir(parents=True)
    contents = {
        "patients": b"ipp\n1",
        "patients.2": b"ipp\n1",
        "adresses": b"\xe9",
        "né 1%": b"",
    }
    for name, content in contents.items():
        (batch_dir / f"{name}.csv").write_bytes(content)
    files_df = InputFolder(spark, str(tmp_path)).files
    assert (
        files_df.dtypes == spark.createDataFrame([], model.SCHEMAS[model.FILES]).dtypes
    )
    extracted_at = datetime.datetime(2025, 1, 3, 7, 5, 40)
    assert to_multiset(
        files_df.select("site", "extracted_at", "extract_name", "content")
    ) == {
        ("north", extracted_at, "patients", b"ipp\n1"): 2,
        ("north", extracted_at, "adresses", b"\xe9"): 1,
        ("north", extracted_at, "né 1%", b""): 1,
    }
    assert files_df.agg(
        F.count_distinct("file_id"), F.count_distinct("batch_id")
    ).first() == (4, 1)


def test_landing_file_with_invalid_path_raises(spark, tmp_path):
    (tmp_path / "extract_files").mkdir()
    (tmp_path / "extract_files" / "patients.csv").write_text("ipp\n1")
    with pytest.raises(Exception, match="<site>/<moment>"):
        InputFolder(spark, str(tmp_path)).files.collect()


def test_new_run_supersedes_previous_run_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    output = OutputFolder(spark, str(tmp_path))
    first_df = output.publish("numbers", spark.range(3))
    output.publish("numbers", spark.range(5))
    assert output.current().read("numbers").count() == 5
    assert first_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_run_is_not_published(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish("numbers", spark.range(3))
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(Exception, match="stopped"), output.new_run() as run:
        run.write_all({"numbers": spark.range(9), "other": failing_df})
    assert [run.read("numbers").count() for run in output.runs()] == [3]


def test_run_is_rejected_after_concurrent_publish(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(PublicationError), output.new_run():
        output.publish("numbers", spark.range(3))
    assert output.last_run_number() == 1


def test_latest_run_is_found_with_few_directory_listings(spark, tmp_path):
    for run_number in range(1, 1001):
        marker = (
            tmp_path / "_published" / f"{run_number:06d}" / f"run-{run_number:06d}-0"
        )
        marker.parent.mkdir(parents=True)
        marker.touch()
    with mock.patch.object(
        filesystem, "list_names", wraps=filesystem.list_names
    ) as list_names_spy:
        assert OutputFolder(spark, str(tmp_path)).current().number == 1000
    assert list_names_spy.call_count < 25


def test_failed_export_preserves_previous_export(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    original_move = filesystem.move

    def export(row_count):
        with output.new_export() as run:
            run.write("numbers", spark.range(row_count))

    def fail_last_move(spark, source, target):
        if "_unfinished" in source:
            raise OSError("stopped")
        original_move(spark, source, target)

    export(3)
    export(5)
    with mock.patch.object(filesystem, "move", fail_last_move), pytest.raises(OSError):
        export(9)
    assert (
        pq.read_table(tmp_path / "current").num_rows
        == pq.read_table(tmp_path).num_rows
        == 5
    )


def test_export_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(PublicationError), OutputFolder(
        spark, str(tmp_path)
    ).new_export():
        pass


def test_stage_writes_to_checkpoint_dir(spark):
    [staged_file] = scratch.stage(spark.range(1, numPartitions=1)).inputFiles()
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    assert (
        str(Path(configured_dir or spark.sparkContext.getCheckpointDir().split(":")[1]))
        in staged_file
    )


def test_scratch_scope_deletes_only_data_staged_inside_it(spark):
    before_df = scratch.stage(spark.range(1))
    with scratch.scratch_scope():
        inside_df = scratch.stage(spark.range(1))
    after_df = scratch.stage(spark.range(1))
    files_exist = [
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (before_df, inside_df, after_df)
    ]
    assert files_exist == [True, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark)


def test_superseded_export_has_owner_only_permissions(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    for cohort_size in (3, 2):
        with output.new_export() as run:
            run.write("cohort", spark.range(cohort_size))
    assert output.current().read("cohort").count() == 2
    assert (tmp_path / "_superseded").stat().st_mode & 0o777 == 0o700
    assert len(list(tmp_path.glob("_superseded/*/cohort.parquet"))) == 1
