"""Small edge-case input tables that are far dirtier than real data.

All names, addresses and corrupted text are synthetic. Values are sampled from short lists so that
ties, duplicates and collisions are common, and a third of the rows share one hot key.
"""

from __future__ import annotations

import csv
import datetime
import io
import random

from idweave import model
from tests.support import make_delivered_file

PLAIN_IDS = [f"{number:09d}" for number in range(1, 140)]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "NULL",
    "9",
    "10",
    "000000001 ",
    "é/1",
    "Ã©/1",
    "x" * 65,
    "😀",
    "￮",
]
BLANKS = [None, None, None, "", "  ", "NULL", " null "]
VALID_DATES = [
    *[
        "2020-12-31",
        "31/12/2020",
        "01-01-2021",
        "2021/01/02",
        "2021-02-01",
        "2021-02-11",
    ],
    *[
        "2023-06-15",
        "2024-02-29",
        "1984-03-07",
        "1984-07-03",
        "2099-12-31",
        "1900-01-01",
    ],
    "1500-05-05",
]
INVALID_DATES = [
    *[
        "2023-02-29",
        "12/31/2020",
        "2021-1-2",
        " 2021-01-02",
        "2021-01-02\n",
        "2021-01/02",
    ],
    *[
        "+12021-01-02",
        "0000-01-01",
        "٢٠٢١-01-02",
        "2021-01-02 00:00:00",
        "inconnue",
        "\t",
    ],
]
DATES = VALID_DATES * 4 + INVALID_DATES + BLANKS
END_DATES = BLANKS * 8 + VALID_DATES * 2 + INVALID_DATES + ["9999-12-31"]
SURNAMES = [
    *[
        "Varnel",
        "VARNEL ",
        "Várnel",
        "Varnelle",
        "Varmel",
        "Le Quorn",
        "LE-QUORN",
        "Ilve",
    ]
    * 3,
    *[
        "Groß",
        "GROSS",
        "Zé",
        "Zé",
        "ZÃ©",
        "ZÃƒÂ©",
        "ÉtÃ©",
        "Ã‰lvo",
        "Łuś",
        "\tTab",
        "\xa0Nb",
    ],
    *[
        'Quo"te',
        "Back\\slash",
        "A,B",
        "#Hash",
        "Two\nLines",
        "Cr\rLf\r\n",
        "Bell\x07",
        "-",
        "😀",
    ],
    *BLANKS,
]
GIVEN_NAMES = [
    *[
        '["Ilve"]',
        '["Ilvé","Oda"]',
        '["Ilva"]',
        '["ilve ", " Oda"]',
        '["Varnel"]',
        '["Oda"]',
    ]
    * 4,
    *[
        '["Ilv\\u00e9"]',
        '["Ilve",null,""]',
        "[]",
        '[""]',
        "[null]",
        '["Ilve',
        "Ilve, Oda",
        "[1]",
    ],
    *[
        '["Ilve"] x',
        "['Ilve']",
        '["Ilve",]',
        '[["Ilve"]]',
        '["a\\"b","c,d"]',
        ' [ "Oda" ] ',
        "{}",
    ],
    *['["IlvÃ©"]', '["NULL"]', '["Oda","Oda"]', '"Oda"', '["a\tb"]'],
    *BLANKS,
]
VALUES_BY_COLUMN = {
    "nom_naissance": SURNAMES,
    "nom_usuel": SURNAMES + BLANKS * 5,
    "prenoms": GIVEN_NAMES,
    "date_naissance": DATES,
    "sexe": [
        "M",
        " h ",
        "Homme",
        "male",
        "1",
        "F",
        "femme",
        "FEMALE",
        "2",
        "X",
        "\tM",
        *BLANKS,
    ],
    "date_deces": END_DATES,
    "date_fin_validite": END_DATES,
    "statut": ["ACTIF", " actif "] * 4
    + ["DEPRECIE", "déprécié", "DÃ‰PRÃ‰CIÃ‰", "ÀCTIF", "", None],
    "ipp_principal": PLAIN_IDS
    + EDGE_CASE_IDS
    + BLANKS * 4
    + [model.CATCH_ALL_ID, "404"] * 8,
    "date_modification": DATES,
    "ligne_adresse": [
        *[
            "1 rue Ilve",
            "1 R. ILVE",
            "1, r ilvé",
            "1 rue Ilvé",
            "2 av. d'Oda",
            "2 AVENUE D ODA",
        ],
        *[
            "3 bd all imp ch pl rte r r",
            'lieu-dit "Le \\ Quorn"',
            "4 allÃ©e",
            "n.u.l.l",
            "...",
        ],
        *["Null.", *BLANKS],
    ],
    "code_postal": ["75001"] * 20
    + [" 75001", "75 001", "04100", "4100", "nw1 6xe", *BLANKS],
    "ville": ["Ilville"] * 25
    + ["ILVILLE ", "Il-ville", "Oda", "Ilvile", "Nu ll", "7", *BLANKS],
    "pays": ["France"] * 12 + [" FRANCE ", "FR", "Belgique", *BLANKS],
    "type_adresse": ["actuelle", "ancienne", *BLANKS],
    "date_debut": DATES,
    "date_fin": END_DATES,
    "opposition": [
        *[
            "O",
            "oui ",
            "TRUE",
            "1",
            "Opposé",
            "ôuï",
            "N",
            " non",
            "False",
            "0",
            "N",
            "non",
        ],
        *["OpposÃ©", "Opposée", "yes", "", None],
    ],
    "date_recueil": DATES,
}

EDGE_CASE_FILES = [
    b"",
    b"\xef\xbb\xbf",
    b" \r\n\n  ",
    b"ipp,sexe",
    b'ipp,"sexe\n000000001,F\n',
    b"sexe,prenoms\nF,Oda\n",
    b",,\n1,2,3\n",
    b'\r\n \r"ipp",ipp,,sexe,sexe, sexe\r000000002,x,y,F,M,z\r\r\t\r"",,,,,\r',
    b"\xef\xbb\xbfipp,nom_naissance\n000000003,\x80\x81\x8d\x8f\x90\x9d\x9f\xe9\n",
    b"\xef\xbb\xbf\xef\xbb\xbfipp,sexe\n000000004,F\n",
    b"ipp,nom_naissance\n000000005,\xed\xa0\x80\n000000006,cut\xc3",
    b'ipp,prenoms\n7,"a""b"\n8,""""\n9,a"b\n10,"a"b\n11, "a"\n12,"a,\n13,","\n14,"""\n',
]


def _random_id(rng: random.Random, hot_id: str | None) -> str | None:
    if hot_id and rng.random() < 1 / 3:
        return hot_id
    return rng.choice(PLAIN_IDS + EDGE_CASE_IDS + [model.CATCH_ALL_ID])


def _rows(rng: random.Random, table: str, count: int, hot_id: str | None) -> list[dict]:
    _, *columns = model.SOURCE_COLUMNS[table]
    rows = [
        {
            "ipp": _random_id(rng, hot_id),
            **{column: rng.choice(VALUES_BY_COLUMN[column]) for column in columns},
        }
        for _ in range(count)
    ]
    return rows + rows[: count // 10]


def _build_merge_chains() -> list[tuple]:
    """Build a long chain ending at a patient, a chain into a cycle, and a two-node cycle."""
    chain = [f"chain{step:02d}" for step in range(11)] + ["000000001"]
    chain_into_cycle = [
        "aaa",
        "tail",
        "loop3",
        "loop1",
        "loop4",
        "loop2",
        "loop5",
        "loop3",
    ]
    paths = (chain, chain_into_cycle, ["left", "right", "left"])
    return [
        (a, "DEPRECIE", b, "2022-01-01")
        for path in paths
        for a, b in zip(path, path[1:])
    ]


def _generate_file_content(rng: random.Random, table: str, rows: list[dict]) -> bytes:
    header = list(model.SOURCE_COLUMNS[table])
    if rng.random() < 0.3:
        rng.shuffle(header)
    if rng.random() < 0.3:
        header.pop()
    header += rng.choice([[], [], [""], ["note"]])
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\r"]))
    writer.writerow(header)
    for row in rows:
        fields = [row.get(column, "extra") for column in header]
        writer.writerow(
            rng.choice([fields] * 12 + [fields[:-1], fields + ["surplus"], []])
        )
    return buffer.getvalue().encode(
        rng.choice(["utf-8", "utf-8-sig", "cp1252"]), errors="replace"
    )


def _generate_files(
    rng: random.Random, patients: list[dict], hot_id: str
) -> list[dict]:
    contents = [(model.PATIENTS, content) for content in EDGE_CASE_FILES]
    contents.append(("visits", b"ipp,ward\n000000001,3\n,4\n"))
    for table in list(model.SOURCE_COLUMNS) * 7:
        contents.append(
            (table, _generate_file_content(rng, table, _rows(rng, table, 10, hot_id)))
        )
    for _ in range(3):
        new_patients = [
            row | {"ipp": f"new{rng.randrange(9)}"} for row in rng.sample(patients, 60)
        ]
        contents.append(
            (model.PATIENTS, _generate_file_content(rng, model.PATIENTS, new_patients))
        )
    file_specs = [(name, content, rng.randint(1, 6)) for name, content in contents]
    file_specs += rng.sample(file_specs, 8)
    rng.shuffle(file_specs)
    files = [
        make_delivered_file(file_id, *spec)
        for file_id, spec in enumerate(file_specs, 1)
    ]
    for file in files:
        delay = datetime.timedelta(
            seconds=rng.choice([600, 3600, 3600.000001, 900_000])
        )
        file["received_at"] = file["extracted_at"] + delay
    return files


def _generate_review(rng: random.Random, review_id: int, hot_id: str) -> tuple:
    reviewed_at = datetime.datetime(rng.choice([2022, 2023]), 1, 1)
    pair = rng.sample(PLAIN_IDS + [hot_id, "404"], 2)
    return review_id, *pair, rng.choice([True, False, None]), reviewed_at


def generate_edge_case_tables(
    seed: int, hot_id: str = model.CATCH_ALL_ID
) -> dict[str, list]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    patients = _rows(rng, model.PATIENTS, 400, hot_id)
    chain_patients = [
        row | {"ipp": ipp} for row, ipp in zip(patients, ["chain03", "tail", "loop4"])
    ]
    reviews = [_generate_review(rng, review_id, hot_id) for review_id in range(60)]
    return {
        model.PATIENTS: patients + chain_patients,
        model.REGISTRY: _rows(rng, model.REGISTRY, 220, None) + _build_merge_chains(),
        model.ADDRESSES: _rows(rng, model.ADDRESSES, 900, hot_id),
        model.ANSWERS: _rows(rng, model.ANSWERS, 700, hot_id) + [("aaa", "oui", None)],
        model.FILES: _generate_files(rng, patients, hot_id),
        model.REVIEWS: reviews,
    }
