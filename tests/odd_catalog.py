"""A small test catalog made up mostly of edge cases.

All names and malformed text are synthetic. Rows are sampled from small value pools with a
fixed seed, producing duplicate keys, tied timestamps and rows with multiple data quality issues.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from showloom.functions.missing import NAN_MARKERS
from showloom.model import DIMENSIONS, PARENT_KEYS, TITLE_FIELDS
from showloom.plans.ingest import HEADER_LINE

SHOW_IDS = [*(f"s{number}" for number in range(70)), "S1", "", "#1"]
MEMBER_IDS = [
    *(f"dt{number:03d}" for number in range(14)),
    "dt7",
    "dt" + "9" * 22,
    "x",
    "",
]

# The last two sort differently by code point than by UTF-16 code unit.
PEOPLE = [
    *("Ann Lee", "ann lee", "Ann  Lee", "Ann\xa0Lee", "Anne Lee", "Ann Le", "nAn Lee"),
    *(
        "Zoë",
        "Zoe\u0308",
        "Zoe",
        "Bo",
        "B",
        "C",
        "\tCy",
        'Al "Ace"',
        "NA",
        "李明",
        "～",
        "😀",
    ),
]
NAMES = {
    "director": PEOPLE,
    "cast_list": PEOPLE,
    "listed_in": ["Drama", "drama", "Farce", "Quests & Capers", "Épopée"],
    "country": ["Norland", "Sudland", "Isle of Å", "None"],
}
TEXTS = [
    *(
        "Tide",
        " tide ",
        "TIDE\t",
        "",
        "  ",
        "NA",
        "\\N",
        "back\\",
        '\\"',
        '"',
        '""',
        "a,b",
    ),
    *("one\r\ntwo\n", "\rcr", "\ufeffmark", "\xa0é😀\xa0", "long " * 5000),
]
VALUES = {
    "show_type": [
        "Movie",
        "Movie",
        "Movie",
        "TV Show",
        "TV Show",
        " Movie ",
        "movie",
        "",
    ],
    "title": TEXTS,
    "release_year": [
        2018,
        2018,
        2019,
        2019,
        2021,
        2015,
        0,
        19,
        -5,
        2**31 - 1,
        -(2**31),
    ],
    "rating": ["12+", "12+", " 12+", "ALL", "", "74 min"],
    "duration": [
        *(
            "95 min",
            "96 min",
            "3 min",
            "007 min",
            "95",
            " 95 min",
            "95min",
            "92.5 min",
            "-4 min",
        ),
        *(
            "1 Season",
            "3 Seasons",
            "999999999 min",
            "9999999999 min",
            "٩٥ min",
            "95 min\n",
            "",
        ),
    ],
    "description": TEXTS,
}
DATE_TEXTS = [
    *(["March 4, 2019", " MAR 04, 2019 ", "may 31, 2020", "February 29, 2020"] * 6),
    *("October 10, 1582", "January 1, 0001", "December 31, 9999", "February 29, 2019"),
    *(
        "Sept 4, 2019",
        "March 4, 2019 or so",
        "March 4, 2019\n",
        "2019-03-04",
        "May 0, 2019",
        "",
    ),
]
DATES = [
    date(2019, 3, 4),
    date(2019, 3, 31),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(1, 1, 1),
]
TIMESTAMPS = [
    datetime(2022, month, day, 23, 59) for month in (1, 2, 7) for day in (1, 28)
]
DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, seconds=1),
    timedelta(days=45),
]


def _generate_title(rng: random.Random) -> dict[str, object]:
    fields = {field: rng.choice(values) for field, values in VALUES.items()}
    for field, names in NAMES.items():
        count = rng.choice([0, 3, 4, 4, 9] if field == "cast_list" else [0, 1, 1, 2, 3])
        items = rng.choices(rng.choice([names, names[:4], [*names, "", " "]]), k=count)
        fields[field] = rng.choice([",", ", ", " , "]).join(items)
    fields["show_id"] = rng.choice(["", "", " "]) + rng.choice(SHOW_IDS[8:])
    fields["date_added"] = rng.choice(DATE_TEXTS)
    return fields


def _generate_documents(rng: random.Random) -> list[dict[str, object]]:
    documents = []
    for _ in range(320):
        fields = _generate_title(rng)
        for field in rng.sample(TITLE_FIELDS, rng.choice([0, 0, 0, 1, 3])):
            fields[field] = (
                None if field == "release_year" else rng.choice([None, *NAN_MARKERS])
            )
        documents.append(fields | {"exported_at": rng.choice(TIMESTAMPS)})
    documents += [*rng.choices(documents, k=30), {"exported_at": TIMESTAMPS[0]}]
    rng.shuffle(documents)
    return [
        fields
        | {
            "raw_id": 7 * n - 20,
            "loaded_at": fields["exported_at"] + rng.choice(DELAYS),
        }
        for n, fields in enumerate(documents)
    ]


def _generate_csv_records(rng: random.Random) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        text = str(value)
        if rng.random() < 0.2 or any(char in text for char in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    titles = [_generate_title(rng) for _ in range(150)]
    records = [
        ",".join(format_csv_field(title[field]) for field in TITLE_FIELDS)
        for title in titles
    ]
    malformed = [text[: rng.randrange(len(text))] for text in records[:15]]
    malformed += [
        text + suffix for text in records[:3] for suffix in (",", '"', "\n", " ")
    ]
    edge_cases = ["", " ", "," * 11, HEADER_LINE, records[0]]
    return [
        (n, f"part{n % 3}.csv", text)
        for n, text in enumerate(records + malformed + edge_cases)
    ]


def _generate_corrections(rng: random.Random) -> list[tuple]:
    corrections = []
    for index in range(130):
        operation = rng.choice(
            ["set", "set", "set", "rekey", "rekey", "delete", "Delete"]
        )
        table = rng.choice(["shows", "shows", "shows", *PARENT_KEYS, "rt_show_genres"])
        ids = [*(SHOW_IDS[:20] if table == "shows" else MEMBER_IDS), "new1", "new2"]
        field = rng.choice(
            ["title", "release_year", "rating", "Title", "show_id", None]
        )
        values = (
            ["2001", " 2001", "x", "", None] if operation == "set" else [*ids, None]
        )
        value = rng.choice([rng.choice(values), f"{index // 4}"])
        corrections.append(
            (
                index,
                rng.choice(TIMESTAMPS),
                table,
                operation,
                rng.choice(ids),
                field,
                value,
            )
        )
    return corrections + corrections[:10]


def edge_case_catalog() -> dict[str, list]:
    """Generate rows for every catalog table."""
    rng = random.Random(7)
    shows = [
        {field: rng.choice([*values, None]) for field, values in VALUES.items()}
        | {"show_id": rng.choice(SHOW_IDS), "date_added": rng.choice([*DATES, None])}
        for _ in range(130)
    ]
    tables = {"shows": shows + shows[:5]}
    for dim in DIMENSIONS:
        names = [*NAMES[dim.list_field][1:], ""]
        ids = [*MEMBER_IDS[1:], *MEMBER_IDS[1:4], "unused"]
        members = [(member_id, rng.choice(names)) for member_id in ids]
        tables[dim.table] = members + members[3:6]
        tables[dim.bridge] = [
            (rng.choice(SHOW_IDS), rng.choice([*MEMBER_IDS, None]))
            for _ in range(240 if dim.table == "casting" else 130)
        ]
    return tables | {
        "raw_titles": _generate_documents(rng),
        "csv_records": _generate_csv_records(rng),
        "corrections": _generate_corrections(rng),
    }
