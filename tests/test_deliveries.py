"""Loading and applying delivered files over several runs. All content is made up for the tests."""

import datetime

import pytest

from idweave import model
from idweave.jobs import consolidation, deliveries, extracts, quality
from idweave.live.patients import live_patient_table
from idweave.plans.deliveries import get_latest_records
from idweave.plans.extracts import parse_lines
from idweave.sources.outputs import OutputFolder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    append_rows,
    assert_same_table,
    to_multiset,
    make_delivered_file,
    get_executed_plan,
    make_df,
    max_partition_fraction,
    settings,
    run_spec_sql,
    stopping_before_publication,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=3)
    )


def test_cutting_files_into_blocks_changes_no_line(spark):
    files = make_df(spark, model.FILES, generate_edge_case_tables(seed=3)[model.FILES])
    assert to_multiset(parse_lines(files, block_lines=3)) == to_multiset(
        parse_lines(files)
    )


def test_only_big_files_are_shuffled_for_parsing(spark):
    files = make_df(spark, model.FILES, generate_edge_case_tables(seed=3)[model.FILES])
    expected = to_multiset(parse_lines(files))
    with settings(spark, CLUSTER_LIKE_CONF):
        lines = parse_lines(files, block_lines=3, big_file_bytes=500)
        assert to_multiset(lines) == expected
        assert get_executed_plan(lines).index("Union") < get_executed_plan(lines).index(
            "Exchange"
        )


def test_the_records_of_a_hot_id_do_not_meet_in_one_task(spark):
    records = spark.range(3000, numPartitions=16).selectExpr(
        "'adresses' extract_name",
        "string(if(id % 3 = 0, 0, id)) ipp",
        "if(id < 30, 1, 2) extracted_at",
        "case when id < 30 then 9 when id < 60 then 7 else 8 end file_id",
        "id",
    )
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        newest = get_latest_records(records)
        assert to_multiset(newest.select("id")) == to_multiset(
            records.filter("ipp != 0 or id >= 60").select("id")
        )
        assert max_partition_fraction(newest) < 0.17


def test_an_earlier_copy_takes_the_place_of_a_file_already_loaded(spark, tmp_path):
    folder = write_tables(tmp_path / "in")
    output = OutputFolder(spark, str(tmp_path / "out"))
    for file_id in (5, 9, 2):
        append_rows(
            folder,
            model.FILES,
            [make_delivered_file(file_id, model.PATIENTS, "ipp\n1\n")],
        )
        ledger = extracts.extract_load_ledger(spark, folder, output.folder)
    assert sorted(ledger.collect()) == [
        (2, "loaded", 2, 1),
        *[(n, "resent", 2, 0) for n in (5, 9)],
    ]
    assert extracts.raw_table(output).read().select("file_id", "ipp").collect() == [
        (2, "1")
    ]


def test_a_merge_is_applied_undone_and_not_overwritten_by_a_late_file(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in",
        patients=[("a", "Varnel"), ("b", "Quorn"), ("untouched", "Ilve")],
        identifiants_ipp=[("a", "ACTIF"), ("b", "ACTIF")],
        adresses=[("a", "1 rue Oda")],
    )
    output = str(tmp_path / "out")

    def deliver(file_id, name, content, day):
        append_rows(
            folder, model.FILES, [make_delivered_file(file_id, name, content, day)]
        )
        table = deliveries.patient_master_upsert(spark, folder, output, runs=1)
        rows = table.filter("ipp_canonique != 'untouched'").collect()
        return {row.ipp_canonique: row.adresse_json is not None for row in rows}

    merge = "ipp,statut,ipp_principal\na,DEPRECIE,b\n,ACTIF,\nshort\n"
    assert deliver(1, model.REGISTRY, merge, day=2) == {"b": True}
    assert deliver(2, model.REGISTRY, "ipp,statut\na,ACTIF\n", day=4) == {
        "a": True,
        "b": False,
    }
    assert deliver(3, model.REGISTRY, merge, day=3) == {"a": True, "b": False}

    merge_run = OutputFolder(spark, output).runs()[1]
    changes = merge_run.read("patient_master_changes").select(
        "ipp_canonique", "deleted"
    )
    assert sorted(changes.collect()) == [("a", True), ("b", False)]
    quarantine = merge_run.read("quarantine").select("line_no", "reason")
    assert sorted(quarantine.collect()) == [(3, "missing_id"), (4, "too_few_fields")]


def test_the_patient_table_resumes_after_a_stop_and_ignores_a_replay(spark, tmp_path):
    tables = generate_edge_case_tables(seed=4, hot_id="000000007")
    files = tables.pop(model.FILES)
    folder = write_tables(tmp_path / "in", **tables)
    output = OutputFolder(spark, str(tmp_path / "out"))
    append_rows(folder, model.FILES, files[::2])
    deliveries.patient_master_upsert(spark, folder, output.folder)
    before = run_spec_sql(folder, "patient_master_upsert")

    append_rows(folder, model.FILES, files[1::2])
    with stopping_before_publication():
        deliveries.patient_master_upsert(spark, folder, output.folder, runs=1)
    assert_same_table(live_patient_table(output).read(), before)

    for _ in range(2):
        table = deliveries.patient_master_upsert(spark, folder, output.folder, runs=1)
        assert_same_table(table, run_spec_sql(folder, "patient_master_upsert"))
    assert output.last_run_number() == 4


@pytest.mark.parametrize("latest_first", [False, True])
def test_files_are_loaded_once_across_runs_and_stops(spark, tmp_path, latest_first):
    files = generate_edge_case_tables(seed=5)[model.FILES]
    files.sort(
        key=lambda file: (file["received_at"], file["file_id"]), reverse=latest_first
    )
    folder = write_tables(tmp_path / "in")
    output = OutputFolder(spark, str(tmp_path / "out"))
    for arrived in (files[:20], files[20:40], files[40:]):
        append_rows(folder, model.FILES, arrived)
        with stopping_before_publication():
            extracts.extract_load_ledger(spark, folder, output.folder)
        extracts.extract_load_ledger(spark, folder, output.folder)

    ledger = extracts.extract_load_ledger(spark, folder, output.folder)
    assert_same_table(ledger, run_spec_sql(folder, "extract_load_ledger"))
    scan = extracts.extract_scan(spark, folder)
    loaded = scan.join(ledger.filter("outcome = 'loaded'"), "file_id", "semi")
    assert to_multiset(extracts.raw_table(output).read()) == to_multiset(loaded)


def test_a_patient_who_disappears_and_returns_starts_a_new_version(spark, tmp_path):
    entries = {2: "DEPRECIE,b", 5: "ACTIF,", 7: "ACTIF,"}
    files = [
        make_delivered_file(
            day, model.REGISTRY, f"ipp,statut,ipp_principal\na,{entry}", day
        )
        for day, entry in entries.items()
    ]
    folder = write_tables(tmp_path, patients=[("a", "Varnel")], extract_files=files)
    versions = deliveries.patient_version_history(spark, folder).drop(
        "patient_fhir_json"
    )
    second = datetime.date(2025, 1, 2)
    fifth = datetime.date(2025, 1, 5)
    assert set(versions.collect()) == {
        ("a", 1, None, second),
        ("b", 1, second, fifth),
        ("a", 2, fifth, None),
    }


def run_and_get_output_folder(job, spark, input_dir, output_dir) -> str:
    job(spark, input_dir, str(output_dir))
    return OutputFolder(spark, str(output_dir)).current().folder


def test_merged_tables_are_an_input_folder(spark, awkward, tmp_path):
    merged = run_and_get_output_folder(
        deliveries.source_upsert, spark, awkward, tmp_path
    )
    assert_same_table(
        consolidation.patient_master(spark, merged),
        run_spec_sql(awkward, "patient_master_upsert"),
    )


def test_set_aside_lines_and_corrections_are_published_with_their_runs(
    spark, awkward, tmp_path
):
    def side_table(job, table):
        folder = run_and_get_output_folder(job, spark, awkward, tmp_path / job.__name__)
        return spark.read.parquet(f"{folder}/{table}.parquet")

    rejects = run_spec_sql(awkward, "extract_line_rejects")
    quarantine = side_table(deliveries.source_upsert, "quarantine")
    assert_same_table(quarantine.filter("reason != 'missing_id'"), rejects)
    assert not quarantine.filter("reason = 'missing_id'").isEmpty()
    assert to_multiset(
        side_table(extracts.patient_master_csv, "quarantine")
    ) == to_multiset(quarantine.filter("reason = 'bad_quotes'"))
    assert_same_table(
        side_table(consolidation.patient_master_repaired, "corrections"),
        run_spec_sql(awkward, "mojibake_repair"),
    )


def test_files_in_a_landing_folder_consolidate_like_their_table(
    spark, awkward, tmp_path
):
    for file in generate_edge_case_tables(seed=3)[model.FILES]:
        batch = (
            tmp_path
            / model.FILES
            / file["site"]
            / f"{file['extracted_at']:%Y%m%d%H%M%S}"
        )
        batch.mkdir(parents=True, exist_ok=True)
        (batch / f"{file['extract_name']}.{file['file_id']}.csv").write_bytes(
            file["content"]
        )
    assert_same_table(
        extracts.patient_master_csv(spark, str(tmp_path)),
        run_spec_sql(awkward, "patient_master_csv"),
    )


def test_repaired_tables_keep_their_rows_and_need_no_second_repair(
    spark, awkward, tmp_path
):
    repaired = run_and_get_output_folder(
        quality.mojibake_repair, spark, awkward, tmp_path
    )
    assert quality.mojibake_repair(spark, repaired).isEmpty()
    sizes = [
        to_multiset(
            quality.quality_missing_rates(spark, folder).select(
                "source_table", "total_rows"
            )
        )
        for folder in (awkward, repaired)
    ]
    assert sizes[0] == sizes[1]


def test_standard_copies_are_valid_utf8_and_corrections_are_traced(
    spark, awkward, tmp_path
):
    summary = extracts.extract_utf8_standardize(spark, awkward, str(tmp_path))
    run = OutputFolder(spark, str(tmp_path)).current()
    texts = [
        bytes(file.content).decode("utf-8") for file in run.read(model.FILES).collect()
    ]
    assert len(texts) == summary.count()
    assert to_multiset(run.read("corrected_files")) == to_multiset(
        summary.filter("corrected")
    )
