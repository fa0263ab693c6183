"""Small edge-case tables with ties, nulls and malformed values. All test data is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from samefolk.sources.tables import ATTRIBUTES, CORE_ATTRIBUTES

START = datetime(2025, 7, 1, tzinfo=UTC)
LONG_STREET = "9 " + "Winding " * 150

# Keep cardinality low so that unrelated records match by chance and keys collide.
VALUES = {
    "given_name": [
        "Ann",
        "ann",
        "Anne",
        "Lee",
        "Liz",
        "x_y",
        "x",
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        " Bo",
        "",
        "UNKNOWN",
    ],
    "family_name": [
        "Lee",
        "Lea",
        "Ann",
        "Smith",
        "Smyth",
        "SMITH",
        "y_z",
        "z",
        "a|b",
        "a%7Cb",
        "Иванов",
        "N/A",
    ],
    "birth_date": [
        "1980-01-02",
        "02/01/1980",
        "19800102",
        "1980-02-01",
        "1980-02-30",
        "1900-01-01",
        "1980-1-2",
        "w",
    ],
    "street": [
        "1 Oak St.",
        "1 Oak Street",
        "2 Oak Street",
        "1 Elm  Rd",
        LONG_STREET,
        LONG_STREET[1:],
        "%00",
        "-",
    ],
    "town": [
        "Ashcraft",
        "Ashcroft",
        "Tymczak",
        "Pfister",
        "Köln",
        "Koln",
        'a "b", c\\',
        "up\r\ndown\n",
        "😀a",
        "a",
    ],
    "postcode": ["00123", "123", ""],
    "phone": ["+999 1-2", "(999) 12", "n/a", "999 13", "999 14"],
    "email": [
        "a@x.example",
        " A@X.example ",
        "b@x.example",
        "a@@x",
        "none",
        "",
        "c@x.example",
    ],
}

HEADER = ",".join(CORE_ATTRIBUTES)
UPLOADS = {
    (1, 1, "a.csv"): [
        "\ufeff" + HEADER.upper(),
        "Ann,Lee,1980-01-02,1 Oak St,Ely",
        "Ann,Lee,1980-01-02,1 Oak St,Ely",
        "x_y,z,w,,",
        "",
        "   ",
        '"Bo,b","O""Neil",,"",Ely,surplus',
        '"unclosed,Lee,1980-01-02,1 Oak St,Ely',
        'mid"quote,Lee,,,',
        '"a"b,Lee,,,',
        "Cut,Short",
        HEADER,
    ],
    (1, 1, "b v1.2.CSV"): [
        "town,street,birth_date,family_name,given_name,town",
        " Ely,,1980-01-02,Lee,Ann,Rye",
    ],
    (1, 2, "c.txt"): [
        '"given_name",family_name,birth_date,street,town',
        "x,y_z,w,9,9",
        "Ann,Lee,1980-01-02,,",
        ",",
    ],
    (1, 3, "header only.csv"): [HEADER],
    (1, 9, "uninvited.csv"): [HEADER, "Ann,Lee,1980-01-02,2 Elm Rd,Rye"],
    (2, 1, "types.csv"): [
        "Surname,small,big,huge,decimal,day,unreal,flag,spaced,blank,,surname",
        "Lee,007,2147483648,9223372036854775808,1e3,2024-02-29,2023-02-29,TRUE, 1,,x,Other",
        "Kim,-2147483648,+1,1,.5,1999-12-31,2024-01-01,false,2,",
    ],
    (2, 2, "tabs.TXT"): [
        "\ufeffTOWN\tgiven_name\ttown",
        'Ely\t"Ann\tRye\textra',
        "\t",
        " ",
    ],
    (2, 2, "objects.json"): [
        '\ufeff{"Given_Name": "Ann", "given_name": "Second", "postcode": 123, "town": true}',
        '{"street": ["a", 1], "family_name": "", "town": null, "birth_date": {"y": 1980}}',
        '{"given_name": "Tail"},,x',
        '{"given_name": "One"} {"given_name": "Two"}',
        '{"given_name": "Closed"}]]',
        '[{"given_name": "Listed"}]',
        "{'given_name': 'Single'}",
        '{"given_name": "Cut',
        "null",
        " {} ",
    ],
    (3, 1, "broken header.csv"): ['"given_name,town', "Ann,Ely"],
    (3, 2, "no header.csv"): [None, "Ann,Ely"],
    (3, 2, "csv"): [HEADER],
    (4, 1, "old.csv.bak"): [HEADER, "Ann"],
    (5, 1, "alone.csv"): [HEADER, "Ann,Lee,,,", "Ann,Lee,,,"],
    (99, 1, "stray.csv"): ["", "Ann"],
}


def _random_attributes(rng: random.Random, base_values=None) -> list:
    """Generate random attributes, or a copy of ``base_values`` with a few values replaced."""
    random_values = [
        None if rng.random() < 0.12 else rng.choice(VALUES[name]) for name in ATTRIBUTES
    ]
    return (
        random_values
        if base_values is None
        else [
            old if rng.random() < 0.75 else new
            for old, new in zip(base_values, random_values)
        ]
    )


def _random_ids(rng: random.Random, n: int) -> list[int]:
    """Generate unique ids in random order, some negative and some wider than 32 bits."""
    return [i * rng.choice([1, -1, 2**40]) for i in rng.sample(range(1, 10 * n), n)]


def _generate_record_tables(rng: random.Random) -> dict:
    people = [_random_attributes(rng) for _ in range(25)]
    timestamps = [None, START, START - timedelta(days=1)]
    records = [
        (
            i,
            rng.choice([1, 1, 1, 2, 3, 4, 99]),
            rng.randint(1, 4),
            *_random_attributes(rng, rng.choice(people)),
        )
        + ('say "hi",\nthen go', rng.choice(timestamps))
        for i in _random_ids(rng, 200)
    ]
    records += [(5000, 1, 1), (5001, 1, 2), (5002, 5, 1, "Solo")]
    record_ids = [record[0] for record in records]

    changes = []
    for change_id in _random_ids(rng, 160):
        changed_at = START + timedelta(hours=12 * rng.randint(0, 20))
        delay = timedelta(hours=rng.choice([0, 0, 1, 1, 30, 48, 48.001, 200, -1]))
        is_deleted = rng.random() < 0.15
        values = (
            [None] * len(ATTRIBUTES)
            if is_deleted
            else _random_attributes(rng, rng.choice(people[:8]))
        )
        record_id = rng.choice(record_ids[:50] + list(range(6000, 6030)))
        changes.append(
            (
                change_id,
                record_id,
                rng.choice([1, 1, 2]),
                rng.randint(1, 3),
                is_deleted,
                *values,
                changed_at,
                changed_at + delay,
            )
        )
    changes.append((7000, 5002, 5, 1, True, *[None] * len(ATTRIBUTES), START, START))

    study_records = []
    for i in _random_ids(rng, 130):
        person_index = rng.randrange(len(people))
        label = None if rng.random() < 0.1 else f"E{person_index}"
        study_records.append(
            (
                i,
                rng.choice([1, 1, 2, 2, 3, 5]),
                label,
                *_random_attributes(rng, people[person_index])[:5],
            )
        )
    study_records += [(5000, 1), (5001, 2), (5002, 7, "")]

    reviews = [
        (
            i,
            rng.choice(record_ids[:30] + [0]),
            rng.choice(record_ids[:30]),
            rng.choice([True, False, None]),
        )
        for i in range(80)
    ]
    watchlist = [
        (
            i,
            *_random_attributes(rng, rng.choice(people[:8]))[:5],
            aliases,
            START + timedelta(days=i - 4),
        )
        for i, aliases in enumerate(
            [None, [], [None], ["LEE", "lee", None], ["Smith", "z", "Lea"]] * 2
        )
    ]
    return {
        "party_records": records,
        "record_changes": changes + rng.sample(changes, 12),
        "study_records": study_records,
        "reviewed_pairs": reviews,
        "watchlist": watchlist,
    }


def _generate_catalogue_tables(rng: random.Random) -> dict:
    words = ["on", "Linkage", "of", "récords", "records", "2"]
    authors = [
        "A. Lee",
        "Ann LEE",
        "B Kim",
        "Wu",
        "C. O'Neil",
        "Д Иванов",
        "E Fox",
        "F Fox",
        "G Orr",
        "--",
        None,
    ]
    citations = [
        (
            i,
            rng.choice("abc"),
            rng.choice(
                [None, "?!", *[", ".join(rng.choices(words, k=rng.randint(1, 12)))] * 8]
            ),
            rng.choice(
                [None, *[rng.choices(authors, k=rng.choice([0, 1, 2, 2, 3]))] * 8]
            ),
            "Papers",
            rng.choice([None, 2000, 2001, 2002]),
        )
        for i in _random_ids(rng, 60)
    ]
    many_authors = [f"X Name{i}" for i in range(30)]
    citations += [
        (5000, "a", "Big", many_authors),
        (5001, "b", "big.", many_authors[20:] + ["Wu"]),
        (5002, "c", "Big", many_authors[:1]),
    ]
    prices = [0.0, -0.0, float("nan"), 9.5, None]
    parts = [
        (
            i,
            rng.choice(["nut", "Nut", None]),
            rng.choice("AB"),
            rng.choice("xyz"),
            rng.choice([1, 2, None]),
            rng.choice(prices),
        )
        for i in _random_ids(rng, 50)
    ]
    return {"citations": citations, "part": parts}


def tables(seed: int = 1) -> dict:
    rng = random.Random(seed)
    match_columns = {
        1: list(CORE_ATTRIBUTES),
        2: ["town", "phone", "given_name", "family_name", "town", "email"],
        3: ["town", "Street", "tax_code", "family_name", "given_name"],
        4: ["given_name", "town"],
        5: list(CORE_ATTRIBUTES),
        6: [],
    }
    participants = [
        (1, 1, True),
        (1, 2, True),
        (1, 3, True),
        (2, 1, True),
        (2, 2, True),
        (3, 1, True),
        (3, 2, True),
    ]
    participants += [
        (4, 1, True),
        (4, 2, False),
        (4, 3, False),
        (5, 1, True),
        (99, 1, False),
    ]
    match_requests = [
        (1, 1, [2]),
        (1, 1, [2, 2]),
        (1, 1, [3, 2]),
        (1, 1, [2, 3]),
        (1, 2, [1, 2]),
        (1, 1, []),
        (1, 1, [1]),
    ]
    match_requests += [
        (1, 9, [1]),
        (1, 3, [4, 1]),
        (2, 1, [2]),
        (3, 2, [1]),
        (4, 1, [2, 3]),
        (6, 1, [2]),
        (99, 1, [2]),
        (98, 1, [2]),
    ]
    return {
        "linkages": [
            (i, "trial", 1, columns, START) for i, columns in match_columns.items()
        ],
        "participants": [
            (i, *row, START + timedelta(days=i % 2))
            for i, row in enumerate(participants)
        ],
        "match_requests": [
            (-i, *row[:2], START + timedelta(hours=i // 3))
            for i, row in enumerate(match_requests)
        ],
        "request_parties": [
            (-i, party) for i, row in enumerate(match_requests) for party in row[2]
        ],
        "upload_lines": [
            (*file_key, line_no, line)
            for file_key, lines in UPLOADS.items()
            for line_no, line in enumerate(lines)
            if line is not None
        ],
        "spellings": [
            ("header", "surname", "family_name"),
            ("header", "small", "postcode"),
            ("header", "big", "small"),
            ("given_name", "liz", "ann"),
            ("given_name", "ann", "anne"),
            ("street", "st", "street"),
            ("street", "rd", "road"),
            ("street", "lee", "lea"),
        ],
        **_generate_record_tables(rng),
        **_generate_catalogue_tables(rng),
    }
