"""A small site dataset covering edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

START = datetime(2024, 3, 9, 23, 0, tzinfo=timezone.utc)

# Hot keys: the first user rates the whole catalog and the first movie is rated by every user.
USERS = [7, -3, 0, 2**40, *range(10, 80)]
MOVIES = [7, -5, 0, 2**41, *range(10, 46)]
RATING_VALUES = [0.0, 0.5, 1.0, 2.0, 3.0, 3.6, 4.0, 4.0, 4.1, 4.5, 5.0, 5.0]
TAGS = [
    "",
    " ",
    "\t",
    "007",
    "null",
    "unknown",
    "Must See",
    "mustsee",
    "must  see",
    "x" * 3000,
]
GENRES = [
    "Drama",
    "Drama|Comedy",
    "Comedy|Comedy",
    "Drama|",
    "",
    " |drama",
    "Unknown",
    "War|Drama",
]
TITLES = [
    'A, "B" \\ (1994)',
    ' a,  "b" \\ (1994) ',
    "1917",
    "Éa (2001)(1999)",
    "éa",
    "雨 (20011)",
]
RAW_IDS = [
    *["7", "10", "11", "12", "-5", "900", "901"] * 4,
    *[
        None,
        "",
        "  ",
        "\t",
        " 12 ",
        "+12",
        "012",
        "12.7",
        "-12.9",
        ".5",
        "12.",
        ".",
        "-",
        "-0",
    ],
    *["1e2", "id12", "１２", "2147483647", "2147483648", "-2147483648.9", "12 ", "1 2"],
]
RAW_RATING_VALUES = [
    *["0", "1.5", "4.1", "4", "5."] * 4,
    *[
        None,
        "",
        " ",
        "\t",
        " 4.0",
        ".5",
        "5.0000001",
        "5.01",
        "1.2.3",
        ".",
        "-1",
        "4e0",
        "9" * 45,
    ],
]
RAW_TEXT = [
    None,
    "",
    "  ",
    "\t",
    " Sci-Fi|Children's ",
    "!!!",
    "? ?",
    "喜剧",
    "1999",
    "007",
    "calm",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all nine tables with enough rows to meet every report's thresholds."""
    rng = random.Random(11)

    def sample_rows(count: int, *column_values: list) -> list[tuple]:
        return [
            tuple(rng.choice(values) for values in column_values) for _ in range(count)
        ]

    users, movies = [None, *USERS], [None, *MOVIES]
    raw_tables = {
        "ratings": sample_rows(400, RAW_IDS, RAW_IDS, RAW_RATING_VALUES)
        + [("user_id", "movie_id", "rating")],
        "tags": sample_rows(150, RAW_IDS, RAW_IDS, RAW_TEXT)
        + [("user_id", "movie_id", "tag")],
        "movies": sample_rows(80, RAW_IDS, [None, " ", *TITLES], RAW_TEXT) * 2,
    }
    raw_tables["ratings"] += [("1", str(movie), "3.5") for movie in range(100, 112)]
    raw_tables["tags"] += [("1", str(movie), "007") for movie in range(100, 112)]
    return {
        "ratings": [
            *sample_rows(1100, users, movies, RATING_VALUES),
            *sample_rows(250, USERS, MOVIES[:4], [4.0, 5.0]),
            *sample_rows(100, USERS, range(50, 56), [4.0, 4.5, 5.0]),
            *sample_rows(100, USERS, range(56, 62), [0.5, 2.0]),
            *sample_rows(20, USERS, [62], [0.0]),
            *[(USERS[0], movie, 4.0) for movie in MOVIES],
            *[(user, MOVIES[0], 4.5) for user in USERS],
            *[(USERS[0], MOVIES[0], 5.0)] * 600,
            *[(user, 63, 5.0) for user in range(200, 216)],
            *[
                (user, movie, 3.0)
                for user in (300, 301, 302)
                for movie in range(70, 82)
            ],
        ],
        "movie_tags": [
            *sample_rows(700, users, [*movies, *range(50, 66)], TAGS),
            *[(USERS[0], MOVIES[0], f"rare {i}") for i in range(70)],
            *[(USERS[0], MOVIES[0], "007")] * 300,
            (999, None, "alone"),
        ],
        "movies": [
            *sample_rows(70, [*movies, *range(50, 58), 99], TITLES, GENRES),
            *[(MOVIES[0], "1917", "Drama")] * 70,
            *[(98, "Twice (2000)", "War")] * 2,
        ],
        **{f"{name}_raw": rows for name, rows in raw_tables.items()},
        "csv_lines": _to_csv_lines(raw_tables),
        "rating_events": _generate_events(rng, 700, [None, -1.0, 45.0, *RATING_VALUES]),
        "tag_events": _generate_events(rng, 200, RAW_TEXT),
    }


def _to_csv_lines(raw_tables: dict[str, list[tuple]]) -> list[tuple]:
    def format_field(value: str | None) -> str:
        if value and "," in value:
            return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return value or ""

    invalid_lines = ["", " \t", "# remark", "1;2;3", ",,", '"","",""', "1,2,3,4,5", "7"]
    lines = [
        (name, ",".join(map(format_field, row)))
        for name, rows in raw_tables.items()
        for row in rows
    ]
    lines += [(name, line) for name in [*raw_tables, "links"] for line in invalid_lines]
    return [(line_number, *line) for line_number, line in enumerate(lines)]


def _generate_events(rng: random.Random, count: int, values: list) -> list[tuple]:
    """Generate events, some duplicated, on a ten-minute grid so many gaps are exactly 30 or 60 minutes."""
    events = []
    for event_id in range(count):
        timestamp = START + timedelta(
            days=rng.choice([0, 0, 0, 3, 12]),
            minutes=10 * rng.randrange(30),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        delay = timedelta(minutes=rng.choice([-5, 0, 60, 61, 14_000]))
        user = rng.choice([None, USERS[0], USERS[0], *USERS[:12]])
        movie = rng.choice([None, 500, *[MOVIES[0]] * 6, *MOVIES[:14]])
        event_time = timestamp if rng.random() > 0.03 else None
        events.append(
            (event_id, user, movie, rng.choice(values), event_time, timestamp + delay)
        )
    events += rng.sample(events, count // 5)
    rng.shuffle(events)
    return events
