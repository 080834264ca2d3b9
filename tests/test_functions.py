"""Tests for column functions. All names and corrupted text are synthetic."""

import codecs
import csv
import datetime
import itertools
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idweave.functions import (
    codes,
    csv_lines,
    dates,
    encoding,
    names,
    postal,
    text,
    typos,
)
from tests import brute_force, support
from tests.support import evaluate_rule

# Each example is a whole column of values, since one Spark job per value would be slow.
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def column_strategy(values):
    return st.lists(values, min_size=40, max_size=120)


def assert_maps(spark, rule, cases: dict):
    assert dict(zip(cases, evaluate_rule(spark, rule, cases))) == cases


def test_only_spaces_and_null_literals_are_blank(spark):
    cases = {None: None, "": None, "  ": None, " nUlL ": None, " a ": "a", "\t": "\t"}
    cases |= {"\xa0": "\xa0", "NULL\n": "NULL\n", "NULLE": "NULLE"}
    assert_maps(spark, text.blank_to_null, cases)
    assert_maps(
        spark,
        text.is_blank,
        {value: cleaned is None for value, cleaned in cases.items()},
    )


def test_letters_key_preserves_non_french_letters(spark):
    cases = {
        "d'Éçô-Ùîà 2": "DECOUIA",
        "Łuñ": "ŁUÑ",
        "groß": "GROSS",
        "é": "E",
        None: None,
    }
    assert_maps(spark, text.letters_key, cases)


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_dates_parse_strictly_under_every_parser_policy(spark, policy):
    expected_date = datetime.date(2004, 6, 9)
    cases = dict.fromkeys(
        ["2004-06-09", "09/06/2004", "09-06-2004", "2004/06/09"], expected_date
    )
    cases |= dict.fromkeys(
        ["2004-6-9", "04-06-09", " 2004-06-09", "2004-06-09\n", "2004-06/09"]
    )
    cases |= dict.fromkeys(
        ["2003-02-29", "06/13/2004", "0000-01-01", "+2004-06-09", "", None]
    )
    cases["10/10/1582"] = datetime.date(1582, 10, 10)
    with support.settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_maps(spark, dates.parse_date, cases)


@hypothesis_settings
@given(column_strategy(st.dates()))
def test_dates_round_trip_through_parsing_and_formatting(spark, days):
    date_strings = [f"{day.day:02d}/{day.month:02d}/{day.year:04d}" for day in days]
    formatted = evaluate_rule(
        spark, lambda value: dates.iso_date(dates.parse_date(value)), date_strings
    )
    assert formatted == [day.isoformat() for day in days]


def test_date_layout_detects_format(spark):
    cases = {"2004/06/09": "yyyy/MM/dd", "31/02/2004": "impossible", "2004": "other"}
    assert_maps(spark, dates.date_layout, cases | {"null": "missing", None: "missing"})


def test_fhir_gender_maps_unrecognized_codes_to_unknown(spark):
    cases = {" h ": "male", "1": "male", "Femme": "female", "2": "female"}
    assert_maps(
        spark,
        codes.fhir_gender,
        cases | dict.fromkeys(["Féminin", "", None], "unknown"),
    )


def test_clean_status_strips_accents_only_from_letter_e(spark):
    cases = {" déprécié ": "DEPRECIE", "à voir": "À VOIR", None: None}
    assert_maps(spark, codes.clean_status, cases)


def test_research_opt_out_distinguishes_letter_o_from_zero(spark):
    cases = {"O": True, "oui ": True, "Opposé": True, "0": False, " Non": False}
    cases |= dict.fromkeys(["Opposée", "OpposÃ©", "yes", "", None])
    assert_maps(spark, codes.objects_to_research, cases)


def test_flatten_given_names_preserves_inner_spaces(spark):
    cases = {
        '[" Ilve ","Oda"]': "Ilve ,Oda",
        "[]": "",
        '["Ilv\\u00e9"]': "Ilv\\u00e9",
        None: None,
    }
    assert_maps(spark, names.flatten_given_names, cases)


def test_given_name_list_falls_back_to_splitting_on_commas(spark):
    cases = {
        '["Ilv\\u00e9", null, " ", "a,b"]': ["Ilvé", "a,b"],
        '["Ilve","Od': ["Ilve", "Od"],
        '["a,b", 1]': ["a", "b", "1"],
        "Ilve, Ilve": ["Ilve", "Ilve"],
        None: [],
    }
    assert_maps(spark, names.given_name_list, cases)


@hypothesis_settings
@given(
    column_strategy(
        st.lists(st.sampled_from(['"a"', '"', ",", " ", "null", "1", "\\", "n", "]"]))
    )
)
def test_is_json_text_array_agrees_with_json_parser(spark, token_lists):
    def is_text_array(candidate):
        try:
            return all(isinstance(item, str) for item in json.loads(candidate))
        except ValueError:
            return False

    candidates = ["[" + "".join(tokens[:5]) + "]" for tokens in token_lists]
    assert evaluate_rule(spark, names.is_json_text_array, candidates) == list(
        map(is_text_array, candidates)
    )


def test_street_key_expands_only_whole_word_abbreviations(spark):
    cases = {
        "12, r. de l'Église": "12 RUE DE L EGLISE",
        "3 all. Allard": "3 ALLEE ALLARD",
        "3 Allée  Allard ": "3 ALLEE ALLARD",
        "7 bd pl": "7 BOULEVARD PLACE",
        "9 rue Chablis": "9 RUE CHABLIS",
        "--": "",
        None: None,
    }
    assert_maps(spark, postal.street_key, cases)


@hypothesis_settings
@given(
    column_strategy(
        st.binary(max_size=6) | st.text(max_size=4).map(lambda t: t.encode("utf-8-sig"))
    )
)
def test_decoding_matches_python_codecs(spark, contents):
    def decode_with_python(content):
        try:
            decoded = (
                content.decode("utf-8-sig") if len(content) > 2 else content.decode()
            )
        except UnicodeDecodeError:
            return ["windows-1252", content.decode("cp1252", errors="replace")]
        return [
            "utf-8-bom" if content.startswith(codecs.BOM_UTF8) else "utf-8",
            decoded,
        ]

    def decode_with_spark(value):
        detected = encoding.detect_encoding(value)
        return F.array(detected, encoding.decode_content(value, detected))

    contents = [*contents, bytes(range(256))]
    assert evaluate_rule(spark, decode_with_spark, contents, pa.binary()) == list(
        map(decode_with_python, contents)
    )


def test_mojibake_repair_handles_repeated_misdecoding(spark):
    garbled, cases = "Zoé €", {}
    for passes in range(1, 5):
        garbled = garbled.encode().decode("cp1252")
        cases[garbled] = {"repaired": "Zoé €", "passes": passes}
    no_repair_cases = dict.fromkeys(
        ["Été", "Ã©té", "Ã©Ł", "Ã\x81", "Ã", "plain", "", None]
    )
    assert_maps(spark, encoding.mojibake_repair, cases | no_repair_cases)


@hypothesis_settings
@given(
    column_strategy(st.lists(st.text('a", é\\', max_size=4), min_size=2, max_size=5))
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    class EchoBuffer:
        write = staticmethod(str)

    lines = [
        csv.writer(EchoBuffer, lineterminator="").writerow(record) for record in records
    ]
    assert evaluate_rule(spark, csv_lines.split_fields, lines) == records


def test_names_within_two_edits_match_and_share_a_signature(spark):
    words = [
        "".join(word)
        for n in range(1, 6)
        for word in itertools.product("AÑ𐐀", repeat=n)
    ]
    pairs = random.Random(0).sample(list(itertools.product(words, words)), 20_000)

    def compare_names(pair):
        signatures = [typos.name_signatures(pair[side]) for side in (0, 1)]
        return F.array(
            typos.names_are_near(pair[0], pair[1]), F.arrays_overlap(*signatures)
        )

    for pair, (is_near, shares_signature) in zip(
        pairs, evaluate_rule(spark, compare_names, pairs, pa.list_(pa.utf8()))
    ):
        assert is_near == (brute_force.edit_distance(*pair) <= 2)
        assert shares_signature or not is_near


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert_maps(
        spark,
        csv_lines.split_fields,
        dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"""']),
    )


def test_very_long_values_do_not_overflow_the_regex_stack(spark):
    [fields] = evaluate_rule(
        spark, csv_lines.split_fields, ['"' + 'a""' * 50_000 + '"' + ",b" * 50_000]
    )
    assert (len(fields), len(fields[0])) == (50_001, 100_000)
    assert_maps(
        spark,
        names.is_json_text_array,
        {json.dumps(["é" * 9_000] + ["a"] * 50_000): True},
    )
    assert evaluate_rule(spark, postal.street_key, ["a " * 50_000 + "a"]) == [
        "A " * 50_000 + "A"
    ]
