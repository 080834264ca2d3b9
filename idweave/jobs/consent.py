"""Jobs for research opt-out status, opt-out history and research cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave import model
from idweave.plans import consent, identities, registry, repair, statistics
from idweave.plans.resolution import build_one_hop_links, get_canonical_patient_ids
from idweave.sources.inputs import InputFolder
from idweave.sources.outputs import OutputFolder, PublicationError
from idweave.sources.scratch import stage

__all__ = [
    "current_opt_out",
    "hidden_objections",
    "stranded_objections",
    "opt_out_periods",
    "objections_monthly",
    "opt_out_rates",
    "research_cohort",
    "research_cohort_reconciled",
]


def current_opt_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest consent answer per canonical id (true: opt-out, null: unparseable)."""
    tables = InputFolder(spark, input_dir)
    return consent.current_answers(
        tables.answers, build_one_hop_links(tables.registry)
    ).drop("ipp")


def hidden_objections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find opt-outs masked by a later unparseable answer, a missing date or a same-day "no"."""
    tables = InputFolder(spark, input_dir)
    return consent.hidden_objections(
        tables.answers, build_one_hop_links(tables.registry)
    )


def stranded_objections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find patients whose opt-out is missed because merges are resolved only one hop."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    return consent.stranded_objections(
        get_canonical_patient_ids(tables.patients, links),
        tables.answers,
        one_hop=links,
        to_persons=registry.build_person_links(tables.registry),
    )


def opt_out_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert dated consent answers to validity periods for point-in-time opt-out lookups."""
    tables = InputFolder(spark, input_dir)
    return consent.build_consent_periods(
        tables.answers, build_one_hop_links(tables.registry)
    )


def objections_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count started, ended and active opt-outs per month."""
    return consent.opt_outs_by_month(opt_out_periods(spark, input_dir))


def opt_out_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report opt-out rates by gender and birth decade to show selection bias in research data."""
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    return statistics.opt_out_rates(
        identities.select_records_with_id(tables.patients, links),
        consent.current_answers(tables.answers, links),
    )


def check_no_opt_outs(cohort: DataFrame, current_answers: DataFrame) -> None:
    """Raise ``PublicationError`` if any cohort patient's latest answer is an opt-out."""
    if not cohort.join(
        current_answers.filter(consent.FLAG_COLUMN), "ipp_canonique", "semi"
    ).isEmpty():
        raise PublicationError("The cohort holds a patient who objects to research.")


def research_cohort(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the patients whose data may be used for research, without names or addresses.

    An ambiguous answer is treated as an opt-out. Merges are resolved only one hop, so opt-outs
    further along a merge chain are missed; ``research_cohort_reconciled`` handles those.
    """
    tables = InputFolder(spark, input_dir)
    links = build_one_hop_links(tables.registry)
    persons = identities.select_person_records(tables.patients, links)
    return _publish_cohort(
        OutputFolder(spark, output_dir), persons, tables.answers, links
    )


def research_cohort_reconciled(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cohort with one row per person, applying opt-outs recorded under any of their ids.

    Mojibake is repaired first so that mis-encoded opt-outs are recognised. Answers with a blank
    or catch-all id are ignored, and an ambiguous answer is treated as an opt-out.
    """
    tables = InputFolder(spark, input_dir)
    patients, registry_entries, answers = (
        repair.repair_values(name, tables.table(name))
        for name in (model.PATIENTS, model.REGISTRY, model.ANSWERS)
    )
    links = stage(registry.build_person_links(registry_entries))
    persons = identities.reconcile_persons(patients, links)
    return _publish_cohort(OutputFolder(spark, output_dir), persons, answers, links)


def _publish_cohort(
    output: OutputFolder, persons: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Write the cohort and recheck it for opt-outs before publishing it as the current export."""
    with output.new_export() as run:
        cohort = run.write("cohort", consent.research_cohort(persons, answers, links))
        check_no_opt_outs(cohort, consent.current_answers(answers, links))
    return output.current().read("cohort")
