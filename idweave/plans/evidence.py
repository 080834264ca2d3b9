"""Build record linkage features that indicate whether two ids belong to the same person.

Only names, birth dates, sex and addresses are used, and every feature is symmetric in ``(a, b)``.
An id's history is its set of facts. Two short histories are compared within a single row; long
histories are never collected in full or replicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions import typos
from idweave.functions.arrays import matching_labels
from idweave.functions.codes import known_gender
from idweave.functions.dates import date_digits, parse_date
from idweave.functions.encoding import mojibake_repair
from idweave.functions.names import given_name_list
from idweave.functions.postal import postcode_key, street_key
from idweave.functions.text import is_blank, letters_key
from idweave.model import PLACEHOLDER_BIRTH_DATE
from idweave.operators.frames import compute_once
from idweave.operators.skew import lookup_join, bloom_filter_join
from idweave.plans.resolution import get_patient_links
from idweave.sources.scratch import stage

FACT_KINDS = (
    "family",
    "any_surname",
    "given",
    "later_given",
    "birth",
    "gender",
    "street",
    "postcode",
)

# Fact kinds that tolerate a typo, mapped to the predicate that detects one.
_NEAR_MATCH_RULES = {
    "family": typos.one_keystroke_apart,
    "given": typos.one_keystroke_apart,
    "birth": typos.dates_are_near,
}

# Surnames are also matched against the other id's given names, and vice versa.
_SWAPPED_NAME_KINDS = {"family": "given", "given": "family"}

# Maximum number of facts per id for the single-row comparison.
_SHORT_HISTORY = 64

FEATURES = (
    *[
        f"{kind}_{outcome}"
        for kind in FACT_KINDS
        for outcome in ("agrees", "conflicts")
    ],
    *[
        f"{kind}_{metric}"
        for kind in _NEAR_MATCH_RULES
        for metric in ("far", "distance")
    ],
    "names_swapped",
)


def _repair_mojibake(column: str) -> Column:
    return F.coalesce(mojibake_repair(column)["repaired"], column)


def _unpivot_to_facts(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    kind_structs = [
        F.struct(F.lit(kind).alias("kind"), v.alias("values"))
        for kind, v in values.items()
    ]
    return rows.select("ipp", F.inline(F.array(*kind_structs))).select(
        "ipp", "kind", F.explode("values").alias("value")
    )


def facts(patients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Extract the distinct ``(ipp, kind, value)`` facts, normalized for comparison."""
    normalized = compute_once(
        patients,
        **{
            f"sound_{c}": _repair_mojibake(c)
            for c in ("nom_naissance", "nom_usuel", "prenoms")
        },
    )
    normalized = compute_once(
        normalized,
        family=letters_key("sound_nom_naissance"),
        given=F.transform(given_name_list("sound_prenoms"), letters_key),
        born=parse_date(F.trim("date_naissance")),
    )
    identity_values = {
        "family": F.array("family"),
        "any_surname": F.array("family", letters_key("sound_nom_usuel")),
        "given": F.slice("given", 1, 1),
        "later_given": F.slice("given", 2, F.size("given")),
        "birth": F.array(date_digits(F.nullif("born", F.lit(PLACEHOLDER_BIRTH_DATE)))),
        "gender": F.array(known_gender("sexe")),
    }
    address_values = {
        "street": F.array(street_key(_repair_mojibake("ligne_adresse"))),
        "postcode": F.array(postcode_key("code_postal")),
    }
    fact_rows = _unpivot_to_facts(normalized, identity_values).union(
        _unpivot_to_facts(addresses, address_values)
    )
    return fact_rows.filter(~is_blank("value")).distinct()


def get_facts_by_source_id(
    ids: DataFrame, patients: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return staged :func:`facts` for the given distinct ids, without following merges."""
    ids = stage(ids)
    filtered_tables = [
        bloom_filter_join(rows, ids, ["ipp"], "left_semi")
        for rows in (patients, addresses)
    ]
    return stage(facts(*filtered_tables))


def get_facts_by_canonical_id(
    ids: DataFrame, patients: DataFrame, addresses: DataFrame, links: DataFrame
) -> DataFrame:
    """Return staged :func:`facts` for the given distinct canonical ids, across all linked ids."""
    id_mapping = stage(get_patient_links(ids, links).select("ipp", "ipp_canonique"))
    resolved_tables = [
        bloom_filter_join(rows, id_mapping, ["ipp"]) for rows in (patients, addresses)
    ]
    return stage(
        facts(
            *[
                rows.withColumn("ipp", F.col("ipp_canonique"))
                for rows in resolved_tables
            ]
        )
    )


def with_features(pairs: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Add :data:`FEATURES` to each ``(ipp_a, ipp_b)`` row, defaulting to 0 without evidence.

    ``fact_rows`` holds the facts for those ids. All of them are used, however long the history.
    """
    pairs = stage(pairs)
    histories = stage(_collect_short_histories(fact_rows))
    joined = pairs
    for side in ("a", "b"):
        joined = lookup_join(
            joined, histories.toDF(f"ipp_{side}", side), [f"ipp_{side}"], "left"
        )
    is_long = (
        (F.col("a.is_long") | F.col("b.is_long")).eqNullSafe(True).alias("is_long")
    )
    compared = compute_once(joined, **_compare_short_histories())
    compared = stage(compared.select(*pairs.columns, *_feature_columns(), is_long))
    short_pair_features = compared.filter("not is_long").drop("is_long")
    if (long_pairs := compared.filter("is_long").select(*pairs.columns)).isEmpty():
        return short_pair_features
    ids = stage(
        long_pairs.select(F.explode(F.array("ipp_a", "ipp_b")).alias("ipp")).distinct()
    )
    return short_pair_features.union(
        _with_features_via_joins(
            long_pairs, stage(bloom_filter_join(fact_rows, ids, ["ipp"]))
        )
    )


def _collect_short_histories(fact_rows: DataFrame) -> DataFrame:
    """Collect each id's values by kind. Histories flagged ``is_long`` may be truncated."""
    # One extra fact is enough to detect a long history; Spark drops the rest before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("ipp").orderBy("kind", "value"))
    truncated = fact_rows.withColumn("place", row_number).filter(
        F.col("place") <= _SHORT_HISTORY + 1
    )
    collected = truncated.groupBy("ipp").agg(
        F.collect_list(F.struct("kind", "value")).alias("all")
    )

    def get_values(kind: str) -> Column:
        return F.filter("all", lambda fact: fact["kind"] == kind)["value"].alias(kind)

    is_long = (F.size("all") > _SHORT_HISTORY).alias("is_long")
    kinds = F.array_distinct("all.kind").alias("kinds")
    history = F.struct(is_long, kinds, *map(get_values, FACT_KINDS))
    return collected.select("ipp", history.alias("history"))


def _compare_short_histories() -> dict[str, Column]:
    """Build the overlap and best-match score expressions for short histories ``a`` and ``b``."""
    a, b = F.col("a"), F.col("b")

    def score_best_match(
        kind: str, metric: Callable[[Column, Column], Column]
    ) -> Column:
        is_near_match = (
            typos.dates_are_near if kind == "birth" else typos.names_are_near
        )

        def score_value(value: Column) -> Column:
            scores = F.transform(
                b[kind], lambda x: F.when(is_near_match(value, x), metric(value, x))
            )
            return F.array_max(scores)

        is_disjoint = ~F.arrays_overlap(a[kind], b[kind])
        return F.when(is_disjoint, F.array_max(F.transform(a[kind], score_value)))

    columns = {
        "shared": matching_labels(
            {kind: F.arrays_overlap(a[kind], b[kind]) for kind in FACT_KINDS}
        ),
        "swapped": F.least(
            *[
                F.arrays_overlap(a[kind], b[_SWAPPED_NAME_KINDS[kind]])
                for kind in _SWAPPED_NAME_KINDS
            ]
        ),
    }
    for kind, is_typo in _NEAR_MATCH_RULES.items():
        columns[f"{kind}_slip"] = score_best_match(kind, is_typo)
        columns[f"{kind}_similarity"] = score_best_match(kind, typos.edit_similarity)
    return columns


def _with_features_via_joins(pairs: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Compute :func:`with_features` by joining individual facts, for histories of any length."""
    profile = F.struct(
        F.count("*").alias("fact_count"), F.collect_set("kind").alias("kinds")
    )
    profiles = stage(fact_rows.groupBy("ipp").agg(profile.alias("profile")))
    profiled_pairs = stage(pairs.withColumn("pair", F.monotonically_increasing_id()))
    for side in ("a", "b"):
        lookup = profiles.toDF(f"ipp_{side}", side)
        profiled_pairs = stage(
            lookup_join(profiled_pairs, lookup, [f"ipp_{side}"], "left")
        )

    # Use the id with fewer facts as the probe side, so that a very long history is not
    # replicated for every pair it appears in.
    a_has_fewer = F.col("a.fact_count") <= F.col("b.fact_count")
    a, b = F.col("ipp_a"), F.col("ipp_b")
    oriented_pairs = profiled_pairs.withColumns(
        {
            "ipp": F.when(a_has_fewer, a).when(~a_has_fewer, b),
            "partner": F.when(a_has_fewer, b).when(~a_has_fewer, a),
        }
    )
    compared = stage(
        oriented_pairs.join(
            _find_shared_kinds(oriented_pairs, fact_rows), "pair", "left"
        )
    )
    compared = compared.join(_score_closest_values(compared, fact_rows), "pair", "left")
    return compared.select(*pairs.columns, *_feature_columns())


def _find_shared_kinds(oriented_pairs: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Return each pair's fact kinds with an exact match, and whether its names are ``swapped``."""
    kind = F.col("kind")
    lookup_kinds = F.array(
        kind,
        *[
            F.when(kind == source, target)
            for source, target in _SWAPPED_NAME_KINDS.items()
        ],
    )
    probes = lookup_join(
        fact_rows, oriented_pairs.select("pair", "ipp", "partner").dropna(), ["ipp"]
    )
    probes = stage(
        probes.withColumn("as_kind", F.explode(F.array_compact(lookup_kinds)))
    )
    partner_facts = fact_rows.toDF("partner", "as_kind", "value")
    is_same_kind = kind == F.col("as_kind")
    return (
        lookup_join(probes, partner_facts, partner_facts.columns, "left_semi")
        .groupBy("pair")
        .agg(
            F.collect_set(F.when(is_same_kind, kind)).alias("shared"),
            (
                F.size(F.collect_set(F.when(~is_same_kind, kind)))
                == len(_SWAPPED_NAME_KINDS)
            ).alias("swapped"),
        )
    )


def _score_closest_values(compared: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Score the best-matching values for each fact kind on which a pair conflicts.

    Only values that share a signature are compared. This finds every match within tolerance:
    two edits for names, one typo for dates.
    """
    conflicting_kind = F.explode(
        matching_labels({kind: _conflicts(kind) for kind in _NEAR_MATCH_RULES})
    )
    conflicts = compared.select(
        "pair", "ipp", "partner", conflicting_kind.alias("kind")
    )
    conflict_keys = conflicts.select(
        F.explode(F.array("ipp", "partner")).alias("ipp"), "kind"
    ).distinct()

    value = F.col("value")
    partner_value = F.col("other")
    is_date = F.col("kind") == "birth"
    signatures = F.when(is_date, typos.date_signatures(value)).otherwise(
        typos.name_signatures(value)
    )
    conflicting_facts = lookup_join(
        fact_rows, conflict_keys, ["ipp", "kind"], "left_semi"
    )
    signature_rows = stage(
        conflicting_facts.withColumn("signature", F.explode(signatures))
    )
    probes = stage(lookup_join(signature_rows, conflicts, ["ipp", "kind"]))
    partner_signatures = signature_rows.withColumnsRenamed(
        {"ipp": "partner", "value": "other"}
    )
    is_near_match = F.when(is_date, typos.dates_are_near(value, partner_value))
    is_near_match = is_near_match.otherwise(typos.names_are_near(value, partner_value))

    aggregations = []
    for kind, is_typo in _NEAR_MATCH_RULES.items():
        for name, metric in (("slip", is_typo), ("similarity", typos.edit_similarity)):
            score = F.when(F.col("kind") == kind, metric(value, partner_value))
            aggregations.append(F.max(score).alias(f"{kind}_{name}"))
    candidates = lookup_join(
        probes, partner_signatures, ["partner", "kind", "signature"]
    )
    return candidates.filter(is_near_match).groupBy("pair").agg(*aggregations)


def _agrees(kind: str) -> Column:
    agrees = F.array_contains("shared", kind)
    if kind in ("family", "any_surname", "given"):
        agrees |= F.col("swapped")
    return agrees.eqNullSafe(True)


def _conflicts(kind: str) -> Column:
    return (
        F.array_contains("a.kinds", kind)
        & F.array_contains("b.kinds", kind)
        & ~_agrees(kind)
    )


def _feature_columns() -> list[Column]:
    features = {"names_swapped": F.col("swapped")}
    for kind in FACT_KINDS:
        features |= {
            f"{kind}_agrees": _agrees(kind),
            f"{kind}_conflicts": _conflicts(kind),
        }
    for kind in _NEAR_MATCH_RULES:
        distance = 1 - F.coalesce(f"{kind}_similarity", F.lit(0.0))
        features[f"{kind}_far"] = _conflicts(kind) & ~F.col(f"{kind}_slip").eqNullSafe(
            True
        )
        features[f"{kind}_distance"] = F.when(_conflicts(kind), distance)
    return [
        F.coalesce(features[name].cast("double"), F.lit(0.0)).alias(name)
        for name in FEATURES
    ]
