"""Small edge-case tables with many nulls, duplicates, ties and malformed strings.

All data, including the corrupted records and the comments, is synthetic.
"""

import math
import random
from datetime import UTC, datetime, timedelta

# The test session's time zone has a daylight saving time transition on the second day.
START = datetime(2024, 3, 9, tzinfo=UTC)

VALID_NUMBERS = [
    "10",
    "12.5",
    " 7",
    "8\t",
    "\n9",
    "+3",
    "-4",
    "0",
    "-0",
    "1e2",
    "25E-1",
    ".5",
    "6.",
]
INVALID_NUMBERS = [None, "", " ", *"NaN inf 1e999 $120 1,250 1d 0x1p3 1_0 ١٢ .".split()]
TITLES = [
    "",
    "plain",
    " padded ",
    "a, b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "end\\",
    "#1",
]
TAGS = [
    "rock",
    " rock ",
    "Rock",
    "\trock",
    "pop",
    "",
    " ",
    "é",
    "é",
    "\U0001f3b8",
    "Ａ",
    "a b",
]
COUNTS = [
    "5",
    "+6",
    "-7",
    "007",
    "",
    "\\N",
    " 8",
    "1.0",
    "many",
    "2147483647",
    "2147483648",
]
LABEL_TEXTS = (
    ["0"] * 8 + ["1"] * 6 + [None, "", "n/a", "-1", " 1 ", "+0", "1.0", "2", "\t1"]
)
WORDS = "the The and a_b 42 don't café Привет http amp rt c cat cats theory \U0001f600 x y".split()
LISTING_FIELDS = (
    "listing_id,title,host_id,host_name,district,neighbourhood,latitude,longitude,room_type,price,"
    "minimum_nights,review_count,days_available"
)
ARTIST_FIELDS = (
    "mbid,artist_mb,artist_lastfm,country_mb,country_lastfm,tags_mb,tags_lastfm,"
    "listeners_lastfm,scrobbles_lastfm,ambiguous_artist"
)


def csv_record(fields):
    """Format fields as a CSV record, quoting them where needed."""
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in texts
    )


def _listings(rng):
    rows = []
    for _ in range(240):
        observed_at = START + timedelta(
            hours=rng.choice([0, 3, 23, 24, 24 * 22 + 23, 24 * 60])
        )
        delay = timedelta(
            hours=rng.choice([1, 47.5, 48, 48.5]), microseconds=rng.choice([0, 1])
        )
        rows.append(
            {
                "listing_id": rng.randrange(30),
                "title": rng.choice([None, *TITLES]),
                "host_id": rng.choice([1, 1, 1, 2, 3, None, rng.randrange(100, 200)]),
                "district": rng.choice(["North", "north", "North ", "", None]),
                "neighbourhood": rng.choice(["Quay", "Hill", None]),
                "latitude": rng.choice([1.5, math.nan, None]),
                "room_type": rng.choice(["flat", None]),
                "price": rng.choice(VALID_NUMBERS * 3 + INVALID_NUMBERS),
                "observed_at": rng.choice([observed_at] * 9 + [None]),
                "received_at": observed_at + delay,
            }
        )
    constant_price_rows = [{**rows[0], "host_id": 4, "price": "0.1"}] * 15
    outliers = [{**rows[0], "host_id": 1, "price": "90000"}] * 2
    unpriced_district_rows = [{**rows[0], "district": "Void", "price": "n/a"}]
    return rows + rows[:20] + constant_price_rows + outliers + unpriced_district_rows


def _listing_csv(rng):
    def make_record(prices, leading_fields=(), n_fields=13):
        title = rng.choice(TITLES)
        district = rng.choice(["North", ""])
        fields = [1, title, 2, "Al", district, "Quay", 1.5, "x", "flat"]
        return csv_record(
            [*leading_fields, *fields, rng.choice(prices), 1, 2, 3, 4][:n_fields]
        )

    long_title_record = (
        '1,"' + 'a"",' * 20_000 + '",2,Al,North,Quay,1,1,flat,"77",1,2,3'
    )
    files = [
        [
            LISTING_FIELDS,
            *(make_record(VALID_NUMBERS) for _ in range(20)),
            long_title_record,
        ],
        [None, "", LISTING_FIELDS, make_record(VALID_NUMBERS), None, ""],
        [
            LISTING_FIELDS,
            *(make_record(VALID_NUMBERS + INVALID_NUMBERS) for _ in range(60)),
            LISTING_FIELDS,
            " ",
        ],
        [
            LISTING_FIELDS,
            *(make_record(VALID_NUMBERS, n_fields=size) for size in (14, 10, 9, 1)),
        ],
        [
            "row," + LISTING_FIELDS,
            *(make_record(VALID_NUMBERS, [0], 14) for _ in range(5)),
        ],
        [LISTING_FIELDS.replace("price", "rate"), make_record(VALID_NUMBERS)],
        ['"price",title,district,price', '5,"",,x', "6,t,d,7"],
        [LISTING_FIELDS],
        [None, ""],
        [make_record(VALID_NUMBERS), make_record(VALID_NUMBERS)],
    ]
    return [
        (i * 100 - file_id, file_id, text)
        for file_id, records in enumerate(files)
        for i, text in enumerate(records)
    ]


def _price_summaries(rng):
    valid = [
        "3\t2\t1",
        "2 15 50",
        " 1\t7.5\t0\t",
        "2.0\t-1e1\t-0",
        "1e1  4\t2",
        "1\t5\t9",
    ]
    invalid = [None, "", "2\t3", "0\t1\t1", "1.5\t1\t1", "2\t1\t-1", "2\tnan\t1"]
    lines = [*valid, *invalid, "1 2 3 4", "1 2 3\n"]
    rows = [
        (i, rng.choice(["North", "Old", None]), rng.choice(lines)) for i in range(60)
    ]
    return [*rows, *rows[:9], (70, "Lost", "task lost"), (71, "Single", "1 4 0")]


def _artists(rng):
    rows = [
        {
            "mbid": f"id{i}",
            "artist_lastfm": rng.choice(
                ["A", "a", "A ", "", None, "\U0001f3b8", "Ａ", f"n{i}"]
            ),
            "country_lastfm": rng.choice(
                ["UK", "UK ", "UK; US", " ", "", None, f"c{i}"]
            ),
            "tags_lastfm": ";".join(
                rng.choices([*TAGS, f"own{i}"], k=rng.choice([0, 1, 2, 6]))
            ),
            "listeners_lastfm": rng.choice([None, 0, -5, 10, 10, 2**31 - 1]),
            "scrobbles_lastfm": rng.choice([None, 1, 900]),
        }
        for i in range(90)
    ]
    many_tag_rows = [
        {
            "mbid": f"long{i}",
            "tags_lastfm": ";".join(["pop", *(f"t{n}" for n in tag_ids)]),
        }
        for i, tag_ids in enumerate([range(700), range(0, 1400, 3), range(690, 705)])
    ]
    return [
        *rows,
        *rows[:10],
        *many_tag_rows,
        {"mbid": "bare"},
        {"mbid": "x", "tags_lastfm": "solo"},
    ]


def _artist_csv(rng):
    def make_line():
        artist_id = rng.choice(
            ["", "\\N", "mbid", " id1", *(f"id{n}" for n in range(84, 96))]
        )
        name = rng.choice(["A", '"B"', '"C, D"', " E ", "\\N", "", "F", "G"])
        fields = [
            artist_id,
            "m",
            name,
            "",
            rng.choice(["UK", "US", "", " "]),
            "",
            "rock; pop",
        ]
        ambiguous_flag = rng.choice(["true", "FALSE", "True", "yes", "1", "", " true"])
        return ",".join(
            [*fields, rng.choice(COUNTS), rng.choice(COUNTS), ambiguous_flag]
        )

    files = [
        [
            ARTIST_FIELDS,
            *(make_line() for _ in range(50)),
            ARTIST_FIELDS,
            None,
            "",
            " ",
            "id1,short",
        ],
        [None, *(make_line() for _ in range(20))],
        ["", make_line(), ARTIST_FIELDS],
        [make_line(), make_line()],
        [ARTIST_FIELDS],
    ]
    return [
        (file_id * 100 + i, file_id, START - timedelta(days=file_id // 2), text)
        for file_id, lines in enumerate(files)
        for i, text in enumerate(lines)
    ]


def _comment_text(rng):
    words = rng.choices([*WORDS, f"w{rng.randrange(40)}"], k=rng.randrange(12))
    separators = [" ", ", ", "\n", "\r\n", '" "', "\\", "\t"]
    text = "".join(word + rng.choice(separators) for word in words)
    return rng.choice(
        [text] * 12 + [None, "", " ", "?!", "the", " padded ", '"', "a\rb", "\\N"]
    )


def _comments_test_labels(rng):
    delays = [timedelta(hours=hours) for hours in (-2, -1, 0, 5, 167.5, 168, 900)]
    jitters = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 1)]
    rows = []
    for _ in range(110):
        i = rng.randrange(70)
        labelled_at = (
            START + timedelta(days=i) + rng.choice(delays) + rng.choice(jitters)
        )
        rows.append(
            (
                f"t{i}",
                *rng.choices(LABEL_TEXTS, k=6),
                rng.choice([labelled_at] * 9 + [None]),
            )
        )
    return rows + rows[:10]


def _maybe_corrupt(rng, value, probability=0.01):
    return (
        rng.choice([None, math.nan, math.inf, -math.inf])
        if rng.random() < probability
        else value
    )


def _specimens(rng, n_rows, n_values):
    rows = []
    for i in range(n_rows):
        plant_id = rng.choice([1, 1, 2, 3, 4, None, 10 + i % 9])
        values = [round(rng.uniform(0, 500), 1) for _ in range(n_values)]
        if plant_id == 3:
            values[1] = 0.0
        if plant_id == 4:
            values[2] = 2 * values[0]
        row_id = (i * 37 % n_rows - n_rows // 2) * (2**63 // n_rows)
        rows.append(
            (row_id, plant_id, *(_maybe_corrupt(rng, value) for value in values))
        )
    return rows


def _feature_rows(rng):
    rows = []
    for i in range(300):
        random_vector = [
            _maybe_corrupt(rng, round(rng.random(), 4), 0.02) for _ in range(3)
        ]
        features = rng.choice(
            [random_vector] * 16 + [[0.5, 0.5, 0.5]] * 4 + [None, [], [0.1], [0.1] * 4]
        )
        segment = rng.choice(["a", "a", "A", None, "negatives"])
        outcome = (
            0 if segment == "negatives" else rng.choice([0, 0, 1, 1, 1, -1, None, 2])
        )
        soft_label = _maybe_corrupt(
            rng, rng.choice([rng.random()] * 6 + [0.0, 1.0, 55.0, -0.1]), 0.05
        )
        label = _maybe_corrupt(rng, rng.gauss(1, 1), 0.05)
        rows.append(
            (i * 7 % 300 * 10**9, segment, features, label, soft_label, outcome)
        )
    return rows


def _embeddings(rng):
    def make_vector(dim):
        return [_maybe_corrupt(rng, rng.gauss(0, 1), 0.003) for _ in range(dim)]

    dims = [64] * 8 + [0, 63, 65]
    rows = [
        (i, make_vector(rng.choice(dims)), rng.choice([1, None])) for i in range(40)
    ]
    return [*rows, (40, None, 1), (41, [0.1] * 64, 7)]


def tables(seed=1):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    test_specimens = _specimens(rng, 60, 8)
    targets = [
        (row[0], _maybe_corrupt(rng, rng.uniform(0, 500), 0.1))
        for row in test_specimens[5:]
    ]
    return {
        "listings": _listings(rng),
        "listing_csv": _listing_csv(rng),
        "price_summaries": _price_summaries(rng),
        "artists": _artists(rng),
        "artist_csv": _artist_csv(rng),
        "comments_train": [
            (
                f"c{i}",
                _comment_text(rng),
                *rng.choices(LABEL_TEXTS, k=3),
                "0",
                "1",
                "n/a",
            )
            for i in range(120)
        ],
        "comments_test": [
            (f"t{i}", _comment_text(rng), START + timedelta(days=i) if i % 11 else None)
            for i in range(60)
        ],
        "comments_test_labels": _comments_test_labels(rng),
        "concrete_train": _specimens(rng, 203, 9),
        "concrete_test": test_specimens,
        "concrete_test_targets": [*targets, (1, 3.0), (2, None)],
        "feature_rows": _feature_rows(rng),
        "embeddings": _embeddings(rng),
    }
