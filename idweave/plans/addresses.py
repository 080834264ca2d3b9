"""Current addresses, address histories and address data quality checks."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.dates import latest_first, parse_date
from idweave.functions.postal import is_french_postcode, postcode_key, street_key
from idweave.functions.text import blank_to_null, is_blank, letters_key
from idweave.operators.frames import compute_once, filter_to_keys
from idweave.operators.ranking import first_per_key, number_rows
from idweave.operators.skew import lookup_join, with_group_totals
from idweave.plans.resolution import (
    deduplicate_by_canonical_id,
    is_void,
    remap_to_canonical_ids,
    resolve,
)
from idweave.sources.scratch import stage

# Source location columns, mapped to their names in the address history.
LOCATION_COLUMNS = {
    "ligne_adresse": "address_line",
    "code_postal": "postal_code",
    "ville": "city",
    "pays": "country",
}

HOME = "home"


def is_open() -> Column:
    """Check for a blank end date, ignoring address type. Future or invalid dates count as closed."""
    return is_blank("date_fin")


def with_json(addresses: DataFrame) -> DataFrame:
    """Add ``adresse_json``: all raw columns except the id, in order, with nulls omitted."""
    return addresses.withColumn(
        "adresse_json", F.to_json(F.struct("*").dropFields("ipp"))
    )


def parse_addresses(addresses: DataFrame) -> DataFrame:
    """Trim text, parse dates and add ``is_open``, which is false for an unparseable end date."""
    return addresses.select(
        "ipp",
        *[
            blank_to_null(name).alias(name)
            for name in (*LOCATION_COLUMNS, "type_adresse")
        ],
        *[parse_date(name).alias(name) for name in ("date_debut", "date_fin")],
        is_open().alias("is_open"),
    )


def _with_start_date(addresses: DataFrame) -> DataFrame:
    start = parse_date("date_debut").alias("start")
    return addresses.select("ipp", *LOCATION_COLUMNS, start, "date_fin", "adresse_json")


def _current_address_order() -> list[Column]:
    return [F.desc_nulls_last("start"), F.desc("adresse_json"), F.col("ipp")]


def select_current_addresses(
    addresses_with_json: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the latest-starting open address per canonical id; the greatest JSON breaks ties."""
    latest = deduplicate_by_canonical_id(
        _with_start_date(addresses_with_json.filter(is_open())),
        links,
        _current_address_order(),
    )
    return latest.select(
        "ipp_canonique", "ipp", *LOCATION_COLUMNS, "start", "adresse_json"
    )


def current_addresses(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Apply :func:`select_current_addresses` to raw rows of the address table."""
    return select_current_addresses(with_json(addresses), links)


def _valid_periods(addresses: DataFrame) -> DataFrame:
    """Keep rows with a valid period, adding ``period_start`` and ``period_end`` (null if open)."""
    parsed = compute_once(
        addresses.filter(F.isnotnull("ipp")),
        period_start=parse_date("date_debut"),
        period_end=parse_date("date_fin"),
    )
    has_valid_end = F.col("period_end") >= F.col("period_start")
    return parsed.filter(F.isnotnull("period_start") & (is_open() | has_valid_end))


def addresses_as_of(
    patient_ids: DataFrame,
    addresses: DataFrame,
    links: DataFrame,
    as_of_dates: Sequence[datetime.date],
) -> DataFrame:
    """Return the latest-starting address in effect on each as-of date, for each patient.

    Each address is shuffled once with an array of the dates it covers, rather than once per date.
    Only the top-ranked address per distinct array is kept, so the number of dates bounds the list
    collected for a patient.
    """
    all_dates = F.lit(sorted(set(as_of_dates))).cast("array<date>")
    remapped = remap_to_canonical_ids(addresses, links).withColumnRenamed(
        "ipp_canonique", "ipp"
    )

    def is_covered(day: Column) -> Column:
        return day.between(F.col("period_start"), F.coalesce("period_end", day))

    fields = ["period_start", "adresse_json", "days"]
    active_addresses = (
        compute_once(
            _valid_periods(with_json(remapped)), days=F.filter(all_dates, is_covered)
        )
        .filter(F.size("days") > 0)
        .select(F.col("ipp").alias("ipp_canonique"), *fields)
    )
    order = [F.desc("period_start"), F.desc("adresse_json")]
    candidates = filter_to_keys(
        patient_ids, first_per_key(active_addresses, ["ipp_canonique", "days"], order)
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct(*fields)), asc=False)
    active_on_date = F.filter(
        "rivals", lambda candidate: F.array_contains(candidate["days"], F.col("as_of"))
    )
    return (
        candidates.groupBy("ipp_canonique")
        .agg(sorted_candidates.alias("rivals"))
        .withColumn("as_of", F.explode(F.array_distinct(F.flatten("rivals.days"))))
        .select(
            "ipp_canonique",
            "as_of",
            active_on_date[0]["adresse_json"].alias("adresse_json"),
        )
    )


def find_gaps_and_overlaps(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Return the periods that overlap an earlier period of the same id or follow a gap.

    Among periods with the same start date, all but the shortest are reported as overlaps. Only the
    shortest is compared with earlier periods, so the number of distinct dates bounds both windows
    regardless of how many periods an id has.
    """
    start = F.col("period_start")
    max_end = F.col("reach")
    max_date = F.lit(datetime.date.max)
    periods = (
        _valid_periods(resolve(addresses, links))
        .select("ipp_canonique", "period_start", "period_end")
        .distinct()
    )
    same_start_window = Window.partitionBy("ipp_canonique", "period_start")
    ranked = periods.withColumns(
        {
            "shortest": F.row_number().over(
                same_start_window.orderBy(F.asc_nulls_last("period_end"))
            )
            == 1,
            "reach": F.max(F.coalesce("period_end", max_date)).over(same_start_window),
        }
    )
    preceding_window = (
        Window.partitionBy("ipp_canonique")
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shortest_periods = ranked.filter("shortest").withColumn(
        "covered", F.max(max_end).over(preceding_window)
    )
    longer_periods = ranked.filter(~F.col("shortest")).withColumn("covered", max_end)
    gap_days = F.datediff(start, "covered") - 1
    return (
        shortest_periods.unionByName(longer_periods)
        .filter(gap_days != 0)
        .select(
            *periods.columns,
            F.when(gap_days > 0, "gap").otherwise("overlap").alias("break_type"),
            F.when(gap_days > 0, gap_days).alias("gap_days"),
        )
    )


def build_history(patient_ids: DataFrame, remapped_addresses: DataFrame) -> DataFrame:
    """Return each patient's cleaned addresses, including duplicates, with inverted end dates nulled.

    ``remapped_addresses`` must already be keyed by canonical id.
    """
    cleaned = compute_once(
        lookup_join(remapped_addresses, patient_ids, ["ipp_canonique"]),
        **{name: blank_to_null(source) for source, name in LOCATION_COLUMNS.items()},
        period_start=parse_date("date_debut"),
        stated_end=parse_date("date_fin"),
    )
    ends_before_start = F.col("stated_end") < F.col("period_start")
    return cleaned.dropna(how="all", subset=list(LOCATION_COLUMNS.values())).select(
        "ipp_canonique",
        F.when(is_open(), HOME).otherwise("old").alias("address_use"),
        *LOCATION_COLUMNS.values(),
        "period_start",
        F.when(ends_before_start, None)
        .otherwise(F.col("stated_end"))
        .alias("period_end"),
    )


def history_order(get_field: Callable[[str], Column] = F.col) -> list[Column]:
    """Return ascending sort keys that put home addresses first, then order by latest start."""
    order = [get_field("address_use") != HOME, latest_first(get_field("period_start"))]
    for name in ("period_end", *LOCATION_COLUMNS.values()):
        order += [get_field(name).isNull(), get_field(name)]
    return order


def build_numbered_history(
    patient_ids: DataFrame, addresses: DataFrame, links: DataFrame
) -> DataFrame:
    """Deduplicate the rows of :func:`build_history` and add a 1-based ``address_no`` per patient."""
    history = build_history(
        patient_ids, remap_to_canonical_ids(addresses, links)
    ).distinct()
    numbered = number_rows(history, ["ipp_canonique"], history_order(), "address_no")
    return numbered.select("ipp_canonique", "address_no", *history.columns[1:])


def _with_address_keys(addresses: DataFrame) -> DataFrame:
    """Add ``line_key`` and ``postal_code``, dropping rows without a street line."""
    keyed = compute_once(
        addresses,
        line_key=street_key("ligne_adresse"),
        postal_code=postcode_key("code_postal"),
    )
    return keyed.filter(~is_blank("line_key"))


def collapse_variants(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Collapse spelling variants of the same address within each id's history."""
    variants = (
        resolve(addresses.filter(F.isnotnull("ipp")), links)
        .groupBy(
            "ipp_canonique",
            "ligne_adresse",
            postcode_key("code_postal").alias("code_postal"),
        )
        .agg(
            F.sum("listings").alias("row_count"),
            F.min(parse_date("date_debut")).alias("first_start"),
            F.bool_or(is_open()).alias("is_open"),
        )
    )
    return (
        _with_address_keys(variants)
        .groupBy("ipp_canonique", "line_key", "postal_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("spellings"),
            F.min("first_start").alias("first_start"),
            F.bool_or("is_open").alias("is_open"),
        )
    )


def detect_moves(addresses: DataFrame, person_links: DataFrame) -> DataFrame:
    """Return the dates on which a person's normalized address changes.

    If several addresses share a start date, the smallest key is used. A first address is not a move.
    """
    projected = addresses.select("ipp", "ligne_adresse", "code_postal", "date_debut")
    remapped = remap_to_canonical_ids(projected.filter(~is_void("ipp")), person_links)
    address_starts = (
        compute_once(_with_address_keys(remapped), moved_on=parse_date("date_debut"))
        .select("ipp_canonique", "line_key", "postal_code", "moved_on")
        .dropna()
    )
    address_key = F.struct("line_key", "postal_code")
    # Keep one address per day so that the number of distinct dates bounds the window size.
    daily = first_per_key(
        address_starts, ["ipp_canonique", "moved_on"], ["line_key", "postal_code"]
    )
    previous_key = F.lag(address_key).over(
        Window.partitionBy("ipp_canonique").orderBy("moved_on")
    )
    return (
        daily.withColumn("before", previous_key)
        .filter(F.col("before") != address_key)
        .select(
            "ipp_canonique",
            "moved_on",
            F.col("before.line_key").alias("from_line"),
            F.col("before.postal_code").alias("from_postal_code"),
            F.col("line_key").alias("to_line"),
            F.col("postal_code").alias("to_postal_code"),
        )
    )


def shared_addresses(persons: DataFrame, current: DataFrame) -> DataFrame:
    """Return current addresses shared by several persons, with their distinct surname counts."""
    return (
        _with_address_keys(current.join(persons, "ipp_canonique"))
        .filter(F.isnotnull("postal_code"))
        .groupBy("line_key", "postal_code")
        .agg(
            F.count("*").alias("patient_count"),
            F.count_distinct(blank_to_null("nom_naissance_norm")).alias(
                "surname_count"
            ),
        )
        .filter(F.col("patient_count") > 1)
    )


def find_rare_towns(addresses: DataFrame, rarity_factor: int = 10) -> DataFrame:
    """Return towns below ``1 / rarity_factor`` of a French postcode's rows, with its modal town."""
    town_counts = (
        compute_once(
            addresses.filter(is_french_postcode("code_postal", "pays")),
            city_key=letters_key("ville"),
        )
        .filter(~is_blank("city_key"))
        .groupBy(F.trim("code_postal").alias("postal_code"), "city_key")
        .agg(F.count("*").alias("row_count"))
    )
    with_totals = with_group_totals(
        stage(town_counts),
        ["postal_code"],
        postcode_rows=F.sum("row_count"),
        usual_city_key=F.min_by("city_key", F.struct(-F.col("row_count"), "city_key")),
    )
    is_rare = F.col("row_count") * rarity_factor < F.col("postcode_rows")
    return with_totals.filter(is_rare & (F.col("city_key") != F.col("usual_city_key")))
