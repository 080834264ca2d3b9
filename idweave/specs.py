"""Reference DuckDB queries that define each job's expected output for the tests.

Each query is a file in the ``sql`` folder next to its job. It reads the input tables by name and
is not designed to scale. Two kinds of macro keep the files short: ``@query(name)`` inlines another
file's query, and ``@<macro>(column)`` expands an entry of :data:`SQL_MACROS`. A name followed by
``over repaired`` runs that query against the tables as transformed by ``over_repaired.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}

# DuckDB uppercases one character at a time, whereas Unicode maps a sharp s to two letters.
_UPPER = "upper(replace($, 'ß', 'SS'))"
_UPPER_TRIMMED = f"trim({_UPPER}, ' ')"
_ACCENT_FOLDED = f"translate({_UPPER_TRIMMED}, 'ÉÈÊËÀÂÄÔÖÙÛÜÎÏÇ', 'EEEEAAAOOUUUIIC')"

# In each macro, $ is the placeholder for the argument.
SQL_MACROS = {
    "capitals": _UPPER_TRIMMED,
    "folded": _ACCENT_FOLDED,
    "is_blank": "coalesce(upper(trim($, ' ')) IN ('', 'NULL'), true)",
    "is_void": "coalesce(upper(trim($, ' ')) IN ('', 'NULL') OR $ = '999999999', true)",
    "filled": "CASE WHEN upper(trim($, ' ')) NOT IN ('', 'NULL') THEN trim($, ' ') END",
    "fixed": "coalesce((SELECT repaired FROM fixes WHERE original = $), $)",
    "letters": rf"regexp_replace({_ACCENT_FOLDED}, '\PL', '', 'g')",
    "date": r"""CASE
        WHEN contains($, '0000') THEN NULL
        WHEN regexp_full_match($, '\d{4}-\d\d-\d\d') THEN try_strptime($, '%Y-%m-%d')
        WHEN regexp_full_match($, '\d\d/\d\d/\d{4}') THEN try_strptime($, '%d/%m/%Y')
        WHEN regexp_full_match($, '\d\d-\d\d-\d{4}') THEN try_strptime($, '%d-%m-%Y')
        WHEN regexp_full_match($, '\d{4}/\d\d/\d\d') THEN try_strptime($, '%Y/%m/%d')
    END::DATE""",
    "status": f"translate({_UPPER_TRIMMED}, 'ÉÈÊË', 'EEEE')",
    "gender": f"""CASE
        WHEN {_UPPER_TRIMMED} IN ('M', 'H', 'HOMME', 'MALE', '1') THEN 'male'
        WHEN {_UPPER_TRIMMED} IN ('F', 'FEMME', 'FEMALE', '2') THEN 'female'
    END""",
    "objects": f"""CASE
        WHEN {_ACCENT_FOLDED} IN ('O', 'OUI', 'TRUE', '1', 'OPPOSE') THEN true
        WHEN {_ACCENT_FOLDED} IN ('N', 'NON', 'FALSE', '0') THEN false
    END""",
    "street_key": rf"""array_to_string(list_transform(
        regexp_extract_all(regexp_replace({_ACCENT_FOLDED}, '\pM', '', 'g'), '[0-9\pL]+'),
        lambda word: CASE word
            WHEN 'R' THEN 'RUE' WHEN 'AV' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD'
            WHEN 'ALL' THEN 'ALLEE' WHEN 'IMP' THEN 'IMPASSE' WHEN 'CH' THEN 'CHEMIN'
            WHEN 'PL' THEN 'PLACE' WHEN 'RTE' THEN 'ROUTE' ELSE word
        END), ' ')""",
    "postcode_key": f"nullif(nullif(replace({_UPPER}, ' ', ''), ''), 'NULL')",
    # DuckDB's JSON parser accepts a trailing comma before the closing bracket.
    "json_item_types": r"""CASE WHEN json_valid($) AND NOT regexp_matches($, ',\s*\]\s*\z') THEN
        CASE WHEN json_type($) = 'ARRAY' THEN
            list_transform(from_json($, '["JSON"]'), lambda item: coalesce(json_type(item), 'NULL'))
        END
    END""",
    # Merge-patching an empty object drops keys with null values.
    "address_json": """json_merge_patch('{}', json_object(
        'ligne_adresse', $.ligne_adresse, 'code_postal', $.code_postal, 'ville', $.ville,
        'pays', $.pays, 'type_adresse', $.type_adresse,
        'date_debut', $.date_debut, 'date_fin', $.date_fin
    ))::VARCHAR""",
    "patient_json": """json_merge_patch('{}', json_object(
        'resourceType', 'Patient',
        'id', $.ipp_canonique,
        'identifier', [json_merge_patch('{}', json_object(
            'use', 'official', 'value', $.ipp_canonique))],
        'name', [json_merge_patch('{}', json_object(
            'use', 'official', 'family', $.nom_naissance_norm, 'given', [$.prenoms_norm]))],
        'gender', $.gender_fhir,
        'birthDate', $.date_naissance_norm,
        'deceasedDateTime', $.date_deces_norm
    ))::VARCHAR""",
}


def render_spec_sql(name: str) -> str:
    """Return a job's reference query with all macros expanded."""

    def expand_macro(match: re.Match) -> str:
        macro, argument = match.groups()
        sql = (
            render_spec_sql(argument)
            if macro == "query"
            else SQL_MACROS[macro].replace("$", argument)
        )
        return f"({sql})"

    base_name, separator, variant = name.rpartition(" over ")
    if separator:
        return render_spec_sql(f"over_{variant}").replace(
            "$statement", f"({render_spec_sql(base_name)})"
        )
    return re.sub(
        r"@(\w+)\(([\w. ]+)\)",
        expand_macro,
        SQL_FILES[name].read_text(encoding="utf-8"),
    )
