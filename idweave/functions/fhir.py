"""Builders for FHIR R4 Patient resources and their elements. ``to_json`` omits null fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.dates import iso_date
from idweave.functions.text import ColumnOrName, as_column

RESOURCE_TYPE = "Patient"

# Regex for the FHIR "id" type.
FHIR_ID_PATTERN = r"[A-Za-z0-9\-.]{1,64}"

OPT_OUT_EXTENSION_URL = "urn:example:opposition-recherche"

_PERIOD = "struct<start: string, `end`: string>"

# Schema of all elements that the jobs write to an active Patient.
PATIENT_SCHEMA = f"""
    resourceType string,
    id string,
    extension array<struct<url: string, valueBoolean: boolean>>,
    identifier array<struct<use: string, value: string, period: {_PERIOD}>>,
    name array<struct<use: string, family: string, given: array<string>>>,
    gender string,
    birthDate string,
    deceasedDateTime string,
    address array<struct<
        use: string, line: array<string>, city: string, postalCode: string, country: string,
        period: {_PERIOD}
    >>
"""

# Additional elements of a Patient that redirects to another.
REDIRECT_SCHEMA = """
    active boolean,
    link array<struct<other: struct<reference: string>, type: string>>
"""


def json_element(**fields: ColumnOrName) -> Column:
    """Build a struct that serializes to a JSON object with the given keys, in order."""
    return F.struct(*[as_column(value).alias(key) for key, value in fields.items()])


def period(**dates: ColumnOrName) -> Column:
    """Build a Period from ``start`` and ``end`` dates, or return null if both are missing."""
    bounds = {key: iso_date(date) for key, date in dates.items()}
    return F.when(F.coalesce(*dates.values()).isNotNull(), json_element(**bounds))


def simplified_patient(
    patient_id: ColumnOrName,
    family: ColumnOrName,
    given: ColumnOrName,
    gender: ColumnOrName,
    born: ColumnOrName,
    died: ColumnOrName,
) -> Column:
    """Build Patient JSON with one identifier and one name, whose ``given`` has a single element."""
    official = F.lit("official")
    return F.to_json(
        json_element(
            resourceType=F.lit(RESOURCE_TYPE),
            id=patient_id,
            identifier=F.array(json_element(use=official, value=patient_id)),
            name=F.array(
                json_element(use=official, family=family, given=F.array(given))
            ),
            gender=gender,
            birthDate=iso_date(born),
            deceasedDateTime=iso_date(died),
        )
    )


def replaced_patient(patient_id: ColumnOrName, successor_id: ColumnOrName) -> Column:
    """Build JSON for an inactive Patient with a ``replaced-by`` link to its successor."""
    successor = json_element(
        reference=F.concat(F.lit(f"{RESOURCE_TYPE}/"), successor_id)
    )
    return F.to_json(
        json_element(
            resourceType=F.lit(RESOURCE_TYPE),
            id=patient_id,
            active=F.lit(False),
            link=F.array(json_element(other=successor, type=F.lit("replaced-by"))),
        )
    )
