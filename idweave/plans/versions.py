"""Build the daily version history (SCD Type 2) of each patient's FHIR document.

Consolidating once per day would multiply the work by the number of days. Instead, each row gets a
validity interval ``[since, until)``, and a patient is re-ranked only on days when one of their
intervals starts or ends. Days are integers here, so sentinels can mark open-ended intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave import model
from idweave.operators.ranking import first_per_key
from idweave.plans import deliveries, identities, resolution
from idweave.sources.scratch import stage

# The extracts on which a simplified document depends.
TABLES = (model.PATIENTS, model.REGISTRY)

_MIN_DAY = -(2**31) + 1
_MAX_DAY = 2**31 - 1


def build_document_versions(
    patients: DataFrame, registry: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per patient and range of extraction dates with an unchanged document.

    ``valid_from`` is null for a version already present in the source tables. ``valid_to`` is
    exclusive, and null for the current version.
    """
    dated_records = records.withColumn(
        "since", F.unix_date(F.col("extracted_at").cast("date"))
    )
    daily_records = stage(deliveries.get_latest_records(dated_records, per=["since"]))

    def build_change_log(table: str, snapshot: DataFrame) -> DataFrame:
        initial = snapshot.filter(F.isnotnull("ipp")).withColumn(
            "since", F.lit(_MIN_DAY)
        )
        return initial.unionByName(
            deliveries.records_to_rows(daily_records, table, snapshot.columns, "since")
        )

    intervals = _resolve_validity_intervals(
        build_change_log(model.PATIENTS, patients),
        build_change_log(model.REGISTRY, registry),
    )
    return _number_versions(_select_best_document_per_interval(intervals))


def _resolve_validity_intervals(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each id's top-ranked row and canonical id per interval of unchanged rows and links."""
    best_candidates = resolution.deduplicate_by_source_id(
        identities.prepare_candidates(patients),
        identities.ranking_order(),
        per=["since"],
    )
    identity = F.struct(*identities.RANKED_FIELDS).alias("identity")
    links = resolution.build_one_hop_links(
        registry.withColumnRenamed("since", "listed"), per=["listed"]
    )
    events = best_candidates.select("ipp", "since", identity).unionByName(
        registry.select("ipp", "since", F.col("since").alias("listed")).distinct(),
        allowMissingColumns=True,
    )
    # Each id has at most two events per day, which bounds the window partition size.
    id_window = Window.partitionBy("ipp").orderBy("since")
    intervals = events.withColumns(
        {
            "identity": F.last("identity", ignorenulls=True).over(id_window),
            "listed": F.max("listed").over(id_window),
            "until": F.lead("since", default=_MAX_DAY).over(id_window),
        }
    ).filter(F.isnotnull("identity") & (F.col("since") < F.col("until")))
    resolved = resolution.fill_missing_links(
        intervals.join(links, ["ipp", "listed"], "left")
    )
    return resolved.select(
        "ipp_canonique", "statut_nettoye", "ipp", "since", "until", "identity.*"
    )


def _select_best_document_per_interval(intervals: DataFrame) -> DataFrame:
    """Split a patient's intervals at every boundary and keep the best document per segment."""
    # With one row per patient and interval, the number of delivery days bounds the window below.
    candidates = first_per_key(
        intervals, ["ipp_canonique", "since", "until"], identities.ranking_order()
    )
    window = Window.partitionBy("ipp_canonique")
    boundaries = F.array_union(
        F.collect_set("since").over(window), F.collect_set("until").over(window)
    )
    segments = (
        candidates.withColumn("days", F.sort_array(boundaries))
        .withColumn(
            "days",
            F.filter("days", lambda d: d.between(F.col("since"), F.col("until"))),
        )
        .select("*", F.posexplode_outer("days").alias("index", "day"))
        .withColumns(
            {"since": F.col("day"), "until": F.get("days", F.col("index") + 1)}
        )
        .filter(F.isnotnull("until"))
    )
    best_candidates = first_per_key(
        segments, ["ipp_canonique", "since"], identities.ranking_order()
    )
    return best_candidates.select(
        "ipp_canonique", "since", "until", identities.build_fhir_document()
    )


def _number_versions(segments: DataFrame) -> DataFrame:
    window = Window.partitionBy("ipp_canonique").orderBy("since")
    is_same_version = (F.lag("until").over(window) == F.col("since")) & (
        F.lag("patient_fhir_json").over(window) == F.col("patient_fhir_json")
    )
    return (
        segments.withColumn("starts_version", ~is_same_version.eqNullSafe(True))
        .withColumn("version_no", F.count_if("starts_version").over(window).cast("int"))
        .groupBy("ipp_canonique", "version_no")
        .agg(
            F.date_from_unix_date(F.nullif(F.min("since"), F.lit(_MIN_DAY))).alias(
                "valid_from"
            ),
            F.date_from_unix_date(F.nullif(F.max("until"), F.lit(_MAX_DAY))).alias(
                "valid_to"
            ),
            F.min("patient_fhir_json").alias("patient_fhir_json"),
        )
    )
