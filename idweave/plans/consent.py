"""Patient consent answers for research use of their data. True means that the patient objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.codes import objects_to_research
from idweave.functions.dates import parse_date
from idweave.operators.ranking import first_per_key
from idweave.operators.skew import lookup_join
from idweave.plans.resolution import (
    deduplicate_by_canonical_id,
    is_void,
    is_merged,
    resolve_reduced,
)
from idweave.sources.scratch import stage

FLAG_COLUMN = "opposition_recherche"
RAW_COLUMN = "opposition_recherche_raw"
DATE_COLUMN = "date_recueil_opposition"
ANSWER_FIELDS = (FLAG_COLUMN, RAW_COLUMN, DATE_COLUMN)


def decode(answers: DataFrame) -> DataFrame:
    """Parse each answer into its id, nullable objection flag, trimmed text and date."""
    return answers.select(
        "ipp",
        objects_to_research("opposition").alias(FLAG_COLUMN),
        F.trim("opposition").alias(RAW_COLUMN),
        parse_date("date_recueil").alias(DATE_COLUMN),
    )


def latest_answer_order() -> list[Column]:
    """The latest day, then the patient's own id, then the smallest id; an objection wins a tie."""
    return [
        F.desc_nulls_last(DATE_COLUMN),
        is_merged(),
        F.col("ipp"),
        F.desc_nulls_last(FLAG_COLUMN),
        F.desc_nulls_last(RAW_COLUMN),
    ]


def current_answers(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the latest answer per canonical id, even if unparseable, with its source id."""
    latest = deduplicate_by_canonical_id(decode(answers), links, latest_answer_order())
    return latest.select("ipp_canonique", "ipp", *ANSWER_FIELDS)


def current_answers_with_counts(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return :func:`current_answers` with ``answers_seen``, the resolved row count per id."""
    counts = (
        resolve_reduced(answers.groupBy("ipp").count(), links)
        .groupBy(F.col("ipp_canonique").alias("answered_id"))
        .agg(F.sum(F.col("count") * F.col("listings")).alias("answers_seen"))
    )
    join_condition = F.col("ipp_canonique").eqNullSafe(F.col("answered_id"))
    return (
        current_answers(answers, links).join(counts, join_condition).drop("answered_id")
    )


def merge_answers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two results of :func:`current_answers_with_counts`, independent of arrival order."""
    total_seen = F.sum("answers_seen").over(Window.partitionBy("ipp_canonique"))
    combined = existing.unionByName(incoming).withColumn("answers_seen", total_seen)
    return first_per_key(combined, ["ipp_canonique"], latest_answer_order())


def get_consent_status(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return each id's ``current_flag`` and ``answer_date``, with three ambiguity flags.

    ``masked``: the latest answer is unparseable and the latest parseable one is an objection.
    ``undated``: an objection has no valid date, so it could be the latest answer.
    ``same_day``: an objection has the same date as the latest answer.
    """
    flag = F.col(FLAG_COLUMN)
    answer_date = F.col(DATE_COLUMN)
    rank = F.col("place")
    decoded = decode(answers.filter(F.isnotnull("ipp"))).withColumn(
        "dated", answer_date.isNotNull()
    )
    # Only the top-ranked answer per (flag, dated) is needed, leaving at most six rows per id.
    ranked = deduplicate_by_canonical_id(
        decoded, links, latest_answer_order(), per=[FLAG_COLUMN, "dated"]
    ).withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("ipp_canonique").orderBy(*latest_answer_order())
        ),
    )
    current_flag = F.min_by(flag, rank)
    ambiguity_checks = {
        "masked": current_flag.isNull()
        & F.min_by(flag, F.when(flag.isNotNull(), rank)),
        "undated": F.bool_or(flag & answer_date.isNull()),
        "same_day": F.max(F.when(flag, answer_date)) == F.max(answer_date),
    }
    return ranked.groupBy("ipp_canonique").agg(
        current_flag.alias("current_flag"),
        F.max(answer_date).alias("answer_date"),
        *[
            check.eqNullSafe(True).alias(name)
            for name, check in ambiguity_checks.items()
        ],
    )


def _is_ambiguous() -> Column:
    return F.col("masked") | F.col("undated") | F.col("same_day")


def hidden_objections(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Return ids that are not flagged as objecting but have an objection that may still apply."""
    not_objecting = ~F.col("current_flag").eqNullSafe(True)
    return (
        get_consent_status(answers, links)
        .filter(not_objecting & _is_ambiguous())
        .drop("answer_date")
    )


def find_withdrawals(
    members: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Return members of a released cohort now excluded by their person's answers, with the reason."""
    flag = F.col("current_flag")
    reason = (
        F.when(flag, "objection")
        .when(flag.isNull(), "unclear")
        .when(_is_ambiguous(), "hidden_objection")
    )
    excluded = (
        get_consent_status(answers, links)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    persons = stage(
        resolve_reduced(members.select(F.col("ipp_canonique").alias("ipp")), links)
    )
    return lookup_join(persons, excluded, ["ipp_canonique"]).select(
        F.col("ipp").alias("ipp_canonique"),
        F.col("ipp_canonique").alias("final_ipp"),
        "reason",
        "answer_date",
    )


def stranded_objections(
    patient_ids: DataFrame,
    answers: DataFrame,
    one_hop: DataFrame,
    to_persons: DataFrame,
) -> DataFrame:
    """Return patients not flagged as objecting whose merge chain's latest answer is an objection.

    One-hop resolution splits a merge chain into several patients, and only one gets the answer.
    Placeholder ids are not patients, so their answers are not attributed to anyone.
    """
    objecting_persons = (
        current_answers(answers, to_persons)
        .filter(FLAG_COLUMN)
        .select(
            F.col("ipp_canonique").alias("final_ipp"),
            F.col("ipp").alias("filed_under"),
            DATE_COLUMN,
        )
    )
    final_id_lookup = to_persons.select(
        F.col("ipp").alias("ipp_canonique"), F.col("ipp_canonique").alias("final_ipp")
    )
    one_hop_flags = current_answers(answers, one_hop).select(
        "ipp_canonique", FLAG_COLUMN
    )
    unflagged_patients = stage(
        patient_ids.filter(~is_void("ipp_canonique"))
        .join(one_hop_flags, "ipp_canonique", "left")
        .filter(~F.col(FLAG_COLUMN).eqNullSafe(True))
        .join(final_id_lookup, "ipp_canonique", "left")
        .withColumn("final_ipp", F.coalesce("final_ipp", "ipp_canonique"))
    )
    return lookup_join(unflagged_patients, objecting_persons, ["final_ipp"]).select(
        "ipp_canonique",
        F.col(FLAG_COLUMN).alias("current_flag"),
        "final_ipp",
        "filed_under",
        DATE_COLUMN,
    )


def build_consent_periods(answers: DataFrame, links: DataFrame) -> DataFrame:
    """Group consecutive answer dates with the same flag into periods; ``valid_to`` is exclusive."""
    dated = decode(answers).dropna(subset=["ipp", DATE_COLUMN])
    # Keep one answer per day so that the number of distinct dates bounds every window below.
    daily = deduplicate_by_canonical_id(
        dated, links, latest_answer_order(), per=[DATE_COLUMN]
    )
    patient_window = Window.partitionBy("ipp_canonique")
    date_window = patient_window.orderBy(DATE_COLUMN)
    period_starts = daily.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "day_count": F.count("*").over(patient_window),
            "unchanged": F.lag(FLAG_COLUMN)
            .over(date_window)
            .eqNullSafe(F.col(FLAG_COLUMN)),
        }
    ).filter((F.col("day_no") == 1) | ~F.col("unchanged"))
    next_day_no = F.coalesce(F.lead("day_no").over(date_window), F.col("day_count") + 1)
    return period_starts.select(
        "ipp_canonique",
        F.col(DATE_COLUMN).alias("valid_from"),
        F.lead(DATE_COLUMN).over(date_window).alias("valid_to"),
        FLAG_COLUMN,
        (next_day_no - F.col("day_no")).alias("answer_days"),
    )


def opt_outs_by_month(consent_periods: DataFrame) -> DataFrame:
    """Count started, ended and active objections per month, including months without events."""
    events = consent_periods.filter(FLAG_COLUMN).select(
        F.posexplode(F.array("valid_from", "valid_to")).alias("is_end", "day")
    )
    monthly_counts = (
        events.dropna()
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(
            F.count_if(F.col("is_end") == 0).alias("started"),
            F.sum("is_end").alias("ended"),
        )
    )
    # An unpartitioned window is safe here because only one row per month remains.
    month_window = Window.orderBy("month")
    months_to_next = F.months_between(F.lead("month").over(month_window), "month").cast(
        "int"
    )
    filled = monthly_counts.withColumns(
        {
            "standing": F.sum(F.col("started") - F.col("ended")).over(month_window),
            "span": F.coalesce(months_to_next, F.lit(1)),
        }
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
    is_gap_month = F.col("offset") > 0
    return filled.select(
        F.add_months("month", F.col("offset")).alias("month_start"),
        *[
            F.when(is_gap_month, 0).otherwise(F.col(name)).alias(name)
            for name in ("started", "ended")
        ],
        "standing",
    )


def research_cohort(
    persons: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Return persons who never answered or clearly do not object, omitting names and addresses."""
    has_no_answer = F.isnull("masked")
    has_no_objection = ~F.col("current_flag") & ~_is_ambiguous()
    return (
        persons.join(get_consent_status(answers, links), "ipp_canonique", "left")
        .filter(has_no_answer | has_no_objection)
        .select(
            "ipp_canonique",
            F.when(has_no_answer, "no_answer").otherwise("no_objection").alias("basis"),
            "gender_fhir",
            F.year("date_naissance_norm").alias("birth_year"),
            F.isnotnull("date_deces_norm").alias("deceased"),
        )
    )
