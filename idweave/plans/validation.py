"""Validate Patient documents from their serialized JSON alone, as an API would receive them.

Applies the FHIR R4 rules for the elements that the jobs write: keys and JSON types at every
nesting level, primitive types, required value sets, and the invariants ele-1, ext-1 and per-1.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from idweave.functions import fhir
from idweave.functions.dates import ISO_FORMAT, parse_date
from idweave.functions.text import matches
from idweave.model import PLACEHOLDER_BIRTH_DATE
from idweave.operators.frames import compute_once
from idweave.operators.skew import lookup_join

ERROR = "error"
WARNING = "warning"

# The required value sets of FHIR R4.
GENDERS = ("male", "female", "other", "unknown")
IDENTIFIER_USES = ("usual", "official", "temp", "secondary", "old")
NAME_USES = ("usual", "official", "temp", "nickname", "anonymous", "old", "maiden")
ADDRESS_USES = ("home", "work", "temp", "old", "billing")
LINK_TYPES = ("replaced-by", "replaces", "refer", "seealso")

# Maximum length of the FHIR "string" type, in characters.
MAX_STRING_LENGTH = 1024 * 1024

# The optional time and time zone suffix of the FHIR "dateTime" type.
_TIME_OF_DAY = (
    r"T([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"
)

# Matches JSON up to the first null, empty object or empty array outside a string literal.
_EMPTY_ELEMENT_PATTERN = (
    r'\A(?:[^"n{\[]++|"(?:[^"\\]++|\\.)*+"|[{\[](?!\s*+[}\]]))*+(?:null|[{\[])'
)

# Fast path: nearly all strings match this pattern, and a match passes every string rule.
_PLAIN_STRING = r"(?![ \xA0])[^\x00-\x1F]{1,1000}+(?<![ \xA0])"

# The same string as a JSON literal without escapes, and a date that is valid in any year.
_PLAIN_JSON_STRING = r'"(?![ \xA0])[^"\\\x00-\x1F]{1,1000}+(?<![ \xA0])"'
_PLAIN_JSON_DAY = (
    r'"(?!0000)\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])'
    r'|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"'
)
_DATE_KEYS = ("birthDate", "deceasedDateTime", "start", "end")

_CORRUPT_RECORD_COLUMN = "unreadable"
_RESOURCE_SCHEMA = f"{fhir.PATIENT_SCHEMA}, {fhir.REDIRECT_SCHEMA}"


def _parse_documents(documents: DataFrame, column: str) -> DataFrame:
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowSingleQuotes": "false",
    }
    schema = f"{_RESOURCE_SCHEMA}, {_CORRUPT_RECORD_COLUMN} string"
    return compute_once(documents, patient=F.from_json(column, schema, options))


def _collect_issues(**rules_by_severity: Mapping[str, Column]) -> Column:
    issues = [
        F.when(
            is_violated,
            fhir.json_element(violation=F.lit(name), severity=F.lit(severity)),
        )
        for severity, rules in rules_by_severity.items()
        for name, is_violated in rules.items()
    ]
    return F.array_compact(F.array(*issues))


def _id_errors() -> dict[str, Column]:
    return {
        "missing_id": F.isnull("patient.id"),
        "bad_id": ~matches("patient.id", fhir.FHIR_ID_PATTERN),
    }


def find_simplified_violations(documents: DataFrame) -> DataFrame:
    """Return one row per issue that would make an API reject or misread a simplified document."""
    name = F.get("patient.name", 0)
    given = F.get(name["given"], 0)
    errors = {
        **_id_errors(),
        "empty_family": name["family"] == "",
        "null_given": given.isNull(),
        "empty_given": given == "",
    }
    issues = _collect_issues(
        error=errors, warning={"joined_given": given.contains(",")}
    )
    return _parse_documents(documents, "patient_fhir_json").select(
        "ipp_canonique", F.inline(issues)
    )


def _pooled(*arrays: Column | str) -> Column:
    """Concatenate the given arrays, skipping any that are null."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def _is_not_one_of(codes: tuple[str, ...]) -> Callable[[Column], Column]:
    return lambda code: ~code.isin(*codes)


def _is_invalid_date(text: Column) -> Column:
    """Check whether the text is non-null but not a valid YYYY, YYYY-MM or YYYY-MM-DD date."""
    padded_date = F.concat(text, F.lit("-01-01")).substr(1, len(ISO_FORMAT))
    well_formed = matches(text, r"\d{4}(-\d\d){0,2}")
    return text.isNotNull() & (
        ~well_formed | parse_date(padded_date, [ISO_FORMAT]).isNull()
    )


def _is_invalid_date_time(text: Column) -> Column:
    return _is_invalid_date(
        F.regexp_replace(text, rf"(?<=\A.{{10}}){_TIME_OF_DAY}\z", "")
    )


def _is_before(left: Column, right: Column) -> Column:
    """Check whether ``left`` strictly precedes ``right`` at their common date precision."""
    precision = F.least(F.length(left), F.length(right), F.lit(len(ISO_FORMAT)))
    return F.left(left, precision) < F.left(right, precision)


def _variant_schema_pattern(data_type: DataType) -> str:
    """Build a regex for the type's ``schema_of_variant`` output. Nulls match any type."""
    if isinstance(data_type, StructType):
        members = "|".join(
            f"{field.name}: {_variant_schema_pattern(field.dataType)}"
            for field in data_type
        )
        return f"(?:VOID|OBJECT<(?:(?:{members})(?:, )?)*+>)"
    if isinstance(data_type, ArrayType):
        return f"(?:VOID|ARRAY<{_variant_schema_pattern(data_type.elementType)}>)"
    return f"(?:VOID|{data_type.simpleString().upper()})"


def _plain_json_pattern(data_type: DataType, key: str = "") -> str:
    """Build a regex for compact JSON with keys in schema order and only plain, non-empty values."""
    if isinstance(data_type, StructType):
        members = [
            f'"{field.name}":{_plain_json_pattern(field.dataType, field.name)}'
            for field in data_type
        ]
        optional_members = "".join(
            rf'(?:{member}(?:,(?=")|(?=\}})))?+' for member in members
        )
        return rf'\{{(?="){optional_members}\}}'
    if isinstance(data_type, ArrayType):
        return (
            rf"\[(?:{_plain_json_pattern(data_type.elementType)}(?:,(?!\])|(?=\])))++\]"
        )
    if isinstance(data_type, BooleanType):
        return "(?:true|false)"
    return _PLAIN_JSON_DAY if key in _DATE_KEYS else _PLAIN_JSON_STRING


def is_plain(text: Column) -> Column:
    """Check whether a single regex pass can confirm valid structure, strings and dates.

    Nearly all resources take this fast path, which skips two more parses and the per-value checks.
    """
    is_short = F.octet_length(text) <= MAX_STRING_LENGTH
    pattern = _plain_json_pattern(StructType.fromDDL(_RESOURCE_SCHEMA))
    return (is_short & matches(text, pattern)).eqNullSafe(True)


def _is_invalid_link(link: Column) -> Column:
    has_valid_reference = matches(
        link["other"]["reference"], f"{fhir.RESOURCE_TYPE}/{fhir.FHIR_ID_PATTERN}"
    )
    return ~(has_valid_reference & link["type"].isin(*LINK_TYPES)).eqNullSafe(True)


def check_resources(resources: DataFrame) -> DataFrame:
    """Validate ``resource_json``, adding ``issues`` and ``conforms`` (true if it has no errors)."""
    patient = F.col("patient")
    text = F.col("resource_json")
    strings = _pooled(
        "patient.identifier.value",
        "patient.name.family",
        F.flatten(F.array_compact("patient.name.given")),
        F.flatten(F.array_compact("patient.address.line")),
        "patient.address.city",
        "patient.address.postalCode",
        "patient.address.country",
    )
    needs_full_check = F.col("unusual")
    parsed = compute_once(
        _parse_documents(
            compute_once(resources, unusual=~is_plain(text)), "resource_json"
        ),
        periods=_pooled("patient.identifier.period", "patient.address.period"),
        strings=F.when(
            needs_full_check,
            F.filter(strings, lambda value: ~matches(value, _PLAIN_STRING)),
        ),
    )
    schema = StructType.fromDDL(_RESOURCE_SCHEMA)
    has_unknown_keys = (
        F.size(F.array_except(F.json_object_keys(text), F.lit(schema.names))) > 0
    )
    # Parsing with an explicit schema would ignore unknown keys and coerce any value to a string.
    matches_schema = matches(
        F.schema_of_variant(F.try_parse_json(text)), _variant_schema_pattern(schema)
    )
    date_times = _pooled(
        "periods.start", "periods.end", F.array("patient.deceasedDateTime")
    )
    has_bad_date = _is_invalid_date(patient["birthDate"]) | F.exists(
        date_times, _is_invalid_date_time
    )
    errors = {
        "unreadable_json": patient.isNull()
        | patient[_CORRUPT_RECORD_COLUMN].isNotNull(),
        "not_a_patient": ~patient["resourceType"].eqNullSafe(fhir.RESOURCE_TYPE),
        "unknown_element": needs_full_check & has_unknown_keys,
        "bad_structure": needs_full_check
        & ~has_unknown_keys
        & ~matches_schema.eqNullSafe(True),
        **_id_errors(),
        "empty_element": needs_full_check & text.rlike(_EMPTY_ELEMENT_PATTERN),
        "blank_string": F.exists("strings", lambda value: matches(value, r"\s*")),
        "string_too_long": F.exists(
            "strings", lambda value: F.length(value) > MAX_STRING_LENGTH
        ),
        "bad_extension": F.exists(
            "patient.extension",
            lambda extension: extension["valueBoolean"].isNull()
            | ~matches(extension["url"], r"\S+").eqNullSafe(True),
        ),
        "bad_link": F.exists("patient.link", _is_invalid_link),
        "bad_gender": ~patient["gender"].isin(*GENDERS),
        "bad_identifier_use": F.exists(
            "patient.identifier.use", _is_not_one_of(IDENTIFIER_USES)
        ),
        "bad_name_use": F.exists("patient.name.use", _is_not_one_of(NAME_USES)),
        "bad_address_use": F.exists(
            "patient.address.use", _is_not_one_of(ADDRESS_USES)
        ),
        "bad_date": needs_full_check & has_bad_date,
        "reversed_period": F.exists(
            "periods", lambda period: _is_before(period["end"], period["start"])
        ),
    }
    warnings = {
        "control_character": F.exists(
            "strings", lambda value: value.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F]")
        ),
        "padded_string": F.exists(
            "strings", lambda value: value.rlike(r"\A[\s\xA0]|[\s\xA0]\z")
        ),
        "no_name": patient["name"].isNull() & patient["link"].isNull(),
        "placeholder_birth_date": patient["birthDate"]
        == PLACEHOLDER_BIRTH_DATE.isoformat(),
        "death_before_birth": _is_before(
            patient["deceasedDateTime"], patient["birthDate"]
        ),
    }
    validated = compute_once(
        parsed, issues=_collect_issues(error=errors, warning=warnings)
    )
    conforms = ~F.array_contains("issues.severity", ERROR)
    return validated.select(*resources.columns, conforms.alias("conforms"), "issues")


def check_redirect_targets(validated: DataFrame) -> DataFrame:
    """Mark a resource as non-conforming if its ``replaced_by`` target failed validation."""
    failed_targets = validated.filter(~F.col("conforms")).select(
        F.col("ipp").alias("replaced_by"), F.lit(True).alias("target_failed")
    )
    target_issues = _collect_issues(error={"target_held_back": F.col("target_failed")})
    updated_columns = {
        "conforms": F.col("conforms") & F.isnull("target_failed"),
        "issues": F.concat("issues", target_issues),
    }
    joined = lookup_join(
        validated.filter(F.isnotnull("replaced_by")),
        failed_targets,
        ["replaced_by"],
        "left",
    )
    redirects = joined.withColumns(updated_columns).select(*validated.columns)
    return validated.filter(F.isnull("replaced_by")).union(redirects)


def violations_of(severity: str) -> Column:
    """Return the names of a validated resource's violations with the given severity."""
    return F.filter("issues", lambda issue: issue["severity"] == severity)["violation"]
