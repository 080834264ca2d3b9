"""Input table schemas and sentinel values."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

PATIENTS = "patients"
REGISTRY = "identifiants_ipp"
ADDRESSES = "adresses"
ANSWERS = "opposition_recherche"
FILES = "extract_files"
REVIEWS = "identity_reviews"

# Columns of the four source extracts, in file order. All are nullable, non-unique strings.
SOURCE_COLUMNS = {
    PATIENTS: (
        "ipp",
        "nom_naissance",
        "nom_usuel",
        "prenoms",
        "date_naissance",
        "sexe",
        "date_deces",
        "date_fin_validite",
    ),
    REGISTRY: ("ipp", "statut", "ipp_principal", "date_modification"),
    ADDRESSES: (
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "type_adresse",
        "date_debut",
        "date_fin",
    ),
    ANSWERS: ("ipp", "opposition", "date_recueil"),
}

SCHEMAS = {
    **{
        table: ", ".join(f"{column} string" for column in columns)
        for table, columns in SOURCE_COLUMNS.items()
    },
    FILES: (
        "file_id bigint, batch_id bigint, site string, extract_name string, "
        "extracted_at timestamp_ntz, received_at timestamp_ntz, content binary"
    ),
    REVIEWS: (
        "review_id bigint, ipp_a string, ipp_b string, same_person boolean, "
        "reviewed_at timestamp_ntz"
    ),
}

# Regex for a well-formed permanent patient ID (IPP).
ID_PATTERN = "[0-9]{9}"

# All unidentified patients share this ID, so it does not identify a single person.
CATCH_ALL_ID = "999999999"

# Admission desks enter this date when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = datetime.date(1900, 1, 1)


class Sources(NamedTuple):
    """The four source extracts used as input to consolidation."""

    patients: DataFrame
    registry: DataFrame
    addresses: DataFrame
    answers: DataFrame

    @classmethod
    def build(cls, load_table: Callable[[str], DataFrame]) -> Sources:
        """Load the extracts by calling ``load_table`` with each table name."""
        return cls(*map(load_table, SOURCE_COLUMNS))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the extracts keyed by table name."""
        return dict(zip(SOURCE_COLUMNS, self))
