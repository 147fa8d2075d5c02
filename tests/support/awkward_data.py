"""Generate random edge-case tables, using small value pools to force collisions and ties.

All names and texts, and the deliberately corrupt files, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

import yaml

from reelframe.operators.lookups import ROUTE_KEYS
from reelframe.operators.requests import ALL_TYPES
from reelframe.schemas import CREW_FIELDS

MAX_LENGTH_NAME = "🎬" * 255
TOO_LONG_NAME = "x" * 256

TITLES = [
    "Vorla",
    "vorla",
    "Vorla ",
    "1942",
    "songs",
    "",
    "100% a_b",
    "Ворота",
    "a/b: c",
    MAX_LENGTH_NAME,
]
TITLES += [f"Film {letter}" for letter in "ABCDEFGHIJKLMNOP"]
PEOPLE = [None, "", "Quen Ash", "QUEN ash", "Ivor Bell", "yes", "O'Dell, Jr."]
ACTORS = [
    "Tel Dralmuk",
    "tel  dralmuk ",
    "Tel Dralmu",
    "Zoë Vor",
    "Zoe\u0308 Vor",
    "A, B",
    "7",
    "",
]
ACTORS += ["\uffff", "𝒜", "ab", "abc", "abd", "xbd", "ba"]
ACTORS += [f"{letter * 3} Player" for letter in "CDEFGHIJKLMNO"]
SONGS = [
    "Dawn",
    "dawn",
    " Dawn",
    "Dusk",
    "Movie",
    "Vorla",
    "songs",
    "12",
    "null",
    "",
    "a: b",
]
COMMENTARY_TYPES = ["long", "long", "long", "short", "Long", "", "a/b"]
LANGUAGES = ["Hindi", "Hindi", "English", "English", "French", "hindi", ""]
TEXTS = [
    "",
    " padded ",
    "A ZORVEL sings.\nTwice: zorvel!",
    "झोरवेली गीत",
    "100% take_2 a\\b",
    "take\n2",
    "痐肔聟，痐肔。",
    "12",
    "~",
    "tab\tand\r\nbreaks\u0085\u2028 \x1b\ufeff",
    "🎵" * 200,
    "é" * 201,
]
SEARCH_TERMS = [
    "vor",
    "ZORVEL",
    "ВОР",
    "100\\%",
    "a\\\\b",
    "\\_",
    "take_2",
    "z%l",
    "\\vor",
    "%",
    "_",
    "0\\",
]
SEARCH_TERMS += ["o'd", "🎵", "e.", "", None]

# Start just before the spring daylight saving time (DST) gap in America/New_York.
START_TIME = datetime(2025, 3, 9, 1, 30)

CORRUPT_FILES = [
    b"",
    b"# only a comment\n",
    b"just text",
    b"[]",
    b"- 1\n- a: 2\n",
    b"a: [1, 2\n",
    b"caf\xe9: 1\n",
    b"a: 1\n---\nb: 2\n",
    b"a: !unknown 1\n",
    b"a: !!python/object/apply:os.getcwd []\n",
    b"a: *nowhere\n",
    b"a: 2023-02-30\n",
    b"a: !!bool maybe\n",
    b"a: \x00\n",
    "a: 1\n".encode("utf-16"),
]

RECORD_VALUES = {
    "id": [
        "1",
        "'1'",
        "2",
        "p3",
        "p4",
        "010",
        "''",
        "null",
        "2.0",
        "[1]",
        "new",
        "yes",
    ],
    "title": ["Dawn", "12", "no", "~", "' x '", "2001-02-03"],
    "Title": ["a", "b"],
    "plays": [
        "5",
        "'+7'",
        "1_000",
        "0x1F",
        "-3",
        "null",
        "2.5",
        "' 4'",
        "9223372036854775808",
    ],
    "rating": ["8.5", "7", "'6.5'", "1e3", "'.5'", "2.0", "null", ".inf", "'1d'"],
    "restored": ["yes", "OFF", "'TRUE'", "false", "null", "1", "'t'"],
    "tags": [
        "[b, a]",
        "{z: 1, a: [é, 1971-03-04]}",
        "mono",
        '"q\\"\\e"',
        "3",
        "true",
        "null",
        "[]",
    ],
    "reels": ["1", "2", "3", "4", "99999999999999999999"],
    "minutes": ["1.5", "2.25", "1.0e+30", "90.0", ".nan"],
    "mixed": ["1", "1", "2.5", "true"],
    "source.kind": ["x", "2024-05-06 07:08:09"],
    "box `office`": ["1", "null"],
    "1984": ["on", "off"],
    "_set_by": ["x"],
    "ID": ["x"],
    "''": ["blank"],
}


def build_movie_document(title: str = "Paper Harbour", **overrides) -> dict:
    """Build a valid movie document, applying ``overrides`` to top-level or metadata keys."""
    root = {
        "commentary_type": "short",
        "songs_order": ["Low Tide", "Lanterns"],
        "commentaries": {
            "English": {title: "About the film.", "Low Tide": "About a song."}
        },
    }
    metadata = {
        "movie_name": title,
        "release_date": "4 March 1971",
        **{role: f"{role} one" for role in CREW_FIELDS},
        "cast": ["Actor B", "Actor A"],
    }
    for key, value in overrides.items():
        (root if key in root else metadata)[key] = value
    return {"metadata": metadata, **root}


def to_yaml_bytes(value) -> bytes:
    return yaml.dump(
        value, Dumper=yaml.CSafeDumper, sort_keys=False, allow_unicode=True
    ).encode()


def _random_choices(random: Random, pool: list, max_count: int) -> list:
    return random.choices(pool, k=random.randint(0, max_count))


def _random_timestamp(random: Random) -> datetime:
    return START_TIME + timedelta(minutes=20 * random.randrange(12))


def _generate_movie_file(random: Random) -> bytes:
    if random.random() < 0.1:
        return random.choice(CORRUPT_FILES)
    title = random.choice(
        [*TITLES[:8], MAX_LENGTH_NAME, "Unseen", "Unseen too", 1942, 2001]
    )
    songs = [*SONGS[:7], 12, True]

    def generate_song_texts() -> dict:
        return {
            song: random.choice([*TEXTS, 5])
            for song in _random_choices(random, songs, 4)
        }

    def generate_language_block() -> dict:
        entries = {
            random.choice([title, title, "Intro", "Dawn"]): random.choice(TEXTS),
            **generate_song_texts(),
        }
        return (
            entries | {"songs": generate_song_texts()}
            if random.random() < 0.6
            else entries
        )

    fields = {
        "release_date": random.choice(
            ["4 March 1971", "04  march\t1971", "29 FEBRUARY 2000"]
        ),
        **{role: random.choice([*PEOPLE, date(2001, 2, 3)]) for role in CREW_FIELDS},
        "cast": _random_choices(
            random, [*ACTORS[:10], "Newcomer", "newcomer", 7, 8], 5
        ),
        "commentary_type": random.choice(COMMENTARY_TYPES),
        "songs_order": _random_choices(random, songs, 6),
        "commentaries": {
            language: generate_language_block()
            for language in _random_choices(random, LANGUAGES, 3)
        },
    }
    invalid_overrides = [
        *(
            {"release_date": text}
            for text in ("29 February 1971", "4 Mar 1971", "4 March 71")
        ),
        *(
            {"release_date": value}
            for value in (None, date(1971, 3, 4), ["4 March 1971"])
        ),
        *({"cast": names} for names in (None, "A", [None], [["A"]], [TOO_LONG_NAME])),
        *(
            {"commentaries": {"Hindi": block}}
            for block in ({}, None, {"songs": {}}, {"a": None})
        ),
        {"commentaries": {"L" * 51: {"a": "b"}}},
        {"commentaries": {None: {"a": "b"}}},
        {"commentaries": {"Hindi": {"a": "b", "songs": {"c": []}}}},
        {"commentaries": []},
        {"movie_name": None},
        {"movie_name": TOO_LONG_NAME, "release_date": ""},
        {"lyricist": TOO_LONG_NAME},
        {"songs_order": [TOO_LONG_NAME]},
        {"commentary_type": "t" * 51},
    ]
    if random.random() < 0.25:
        fields |= random.choice(invalid_overrides)
    document = build_movie_document(title, **fields)
    if random.random() < 0.03:
        del document["metadata"]["producer"]
    return random.choice([b"", b"\xef\xbb\xbf"]) + to_yaml_bytes(document)


def _generate_record_file(random: Random) -> bytes:
    if random.random() < 0.2:
        return random.choice(CORRUPT_FILES)
    keys = ["id", "id", *random.sample(list(RECORD_VALUES), 4)]

    def generate_record() -> str:
        fields = (
            f"{key}: {random.choice(RECORD_VALUES[key])}"
            for key in _random_choices(random, keys, 5)
        )
        return f"{{{', '.join(fields)}}}"

    if random.random() < 0.2:
        return generate_record().encode()
    return "".join(
        f"- {generate_record()}\n" for _ in range(random.randint(1, 6))
    ).encode()


def _generate_file_rows(random: Random, count: int, generate_content) -> list[dict]:
    def generate_path(index: int) -> str:
        directories = _random_choices(
            random, ["a", "a b", "a-b", "1971", "_x [1]", "É"], 4
        )
        return "/".join(
            [
                *directories,
                f"{index}{random.choice(['.yaml'] * 12 + ['.yml', '.YAML'])}",
            ]
        )

    return [
        {
            "file_path": generate_path(index),
            "modified_at": _random_timestamp(random),
            "file_bytes": generate_content(random),
        }
        for index in range(count)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a full dataset that guarantees only unique keys and non-null required columns."""
    random = Random(seed)
    choice = random.choice
    bigint_id = 1 << 33
    movie_ids = [*random.sample(range(1, 40), 29), bigint_id]
    song_ids = random.sample(range(1, 90), 70)
    commentary_ids = random.sample(range(1, 500), 420)
    cast_ids = random.sample(range(1, 50), len(ACTORS))

    def choose_movie_id() -> int | None:
        return choice([*movie_ids, None, 0, bigint_id + 1])

    songs = [
        {
            "song_id": song_id,
            "movie_id": choice(
                [movie_ids[0], choose_movie_id(), choose_movie_id(), choose_movie_id()]
            ),
            "song_name": choice(SONGS),
            "song_order": choice([None, 0, 1, 2, 2, 3]),
        }
        for song_id in song_ids
    ]

    def choose_foreign_keys() -> dict:
        song = choice(songs)
        return choice(
            [
                {"movie_id": movie_ids[0], "song_id": None},
                {"movie_id": choose_movie_id(), "song_id": None},
                {"movie_id": song["movie_id"], "song_id": song["song_id"]},
                {"movie_id": choose_movie_id(), "song_id": choice([*song_ids, 0, 91])},
            ]
        )

    def generate_commentary_fields() -> dict:
        return {
            "commentary_type": choice(COMMENTARY_TYPES),
            "language": choice(LANGUAGES),
            "commentary_text": choice(TEXTS),
        }

    def generate_change_request(seq: int) -> dict:
        fields = {
            "commentary_id": choice([*commentary_ids[:40], 501]),
            "movie_name": choice([*TITLES, *"UVWXYZ", TOO_LONG_NAME]),
            "release_date": choice(
                ["1999-12-31"] * 25 + ["", "1987-02-30", "1987-6-9", "0000-01-01"]
            ),
            **{role: choice(PEOPLE * 9 + [TOO_LONG_NAME]) for role in CREW_FIELDS},
            "cast_names": _random_choices(
                random, [*ACTORS, *"UVW", None, TOO_LONG_NAME], 4
            ),
            "song_name": choice([*SONGS, *"UV", TOO_LONG_NAME]),
            "song_order": choice([-1, 0, 5]),
            **generate_commentary_fields(),
            **choice([{}] * 15 + [{"language": "L" * 51}]),
        }
        request_type = choice(
            [*ALL_TYPES[:6] * 5, *ALL_TYPES[3:5] * 5, *ALL_TYPES[6:], "Patch_Song"]
        )
        omit_probability = 0.3 if request_type.startswith("patch") else 0.05
        populated_fields = {
            key: value
            for key, value in fields.items()
            if random.random() > omit_probability
        }
        foreign_keys = choose_foreign_keys() | (
            {"song_id": choice([*song_ids, 0, None])} if "song" in request_type else {}
        )
        return (
            {
                "seq": seq,
                "requested_at": _random_timestamp(random),
                "request_type": request_type,
            }
            | foreign_keys
            | populated_fields
        )

    cast_groups = [random.sample(cast_ids[:20], 5) for _ in range(4)]
    movie_cast_pairs = {
        (movie_id, cast_id)
        for movie_id in [*movie_ids[:20], bigint_id + 1]
        for cast_id in [
            *_random_choices(random, choice(cast_groups), 12),
            *_random_choices(random, [*cast_ids[:20], 99], 1),
        ]
    }
    costar_chain = zip(movie_ids[20:26], cast_ids[19:], cast_ids[20:], strict=False)
    movie_cast_pairs |= {
        (movie_id, cast_id) for movie_id, *pair in costar_chain for cast_id in pair
    }
    movie_cast_pairs |= {(movie_ids[0], cast_id) for cast_id in cast_ids[8:20]}
    requests = [
        generate_change_request(seq) for seq in random.sample(range(-50, 5_000), 450)
    ]
    return {
        "movies": [
            {
                "movie_id": movie_id,
                "movie_name": choice(TITLES[:8] * 3 + TITLES + [TOO_LONG_NAME]),
                "release_date": choice(
                    [None, date(1971, 3, 4), date(1971, 12, 31), date(987, 1, 1)]
                ),
                **{role: choice(PEOPLE) for role in CREW_FIELDS},
                "created_at": choice([None, _random_timestamp(random)]),
            }
            for movie_id in movie_ids
        ],
        "cast_members": [
            {"cast_id": cast_id, "cast_name": name}
            for cast_id, name in [*zip(cast_ids, ACTORS, strict=True), (60, ACTORS[0])]
        ],
        "movie_cast": [
            {"movie_id": movie_id, "cast_id": cast_id}
            for movie_id, cast_id in sorted(movie_cast_pairs)
        ],
        "songs": songs,
        "commentaries": [
            {
                "commentary_id": commentary_id,
                "created_at": choice([None, _random_timestamp(random)]),
            }
            | choose_foreign_keys()
            | generate_commentary_fields()
            for commentary_id in commentary_ids
        ],
        "change_requests": requests + random.sample(requests, 30),
        "lookup_requests": [
            {
                "request_id": request_id,
                "requested_at": _random_timestamp(random),
                "route": choice([*ROUTE_KEYS, "elsewhere"]),
                "movie_name": choice([*TITLES[:10], None]),
                "song_name": choice([*SONGS, "Unsung", None]),
                "commentary_type": choice([*COMMENTARY_TYPES, None, None]),
                "language": choice([*LANGUAGES, None, None]),
                **choose_foreign_keys(),
            }
            for request_id in range(250)
        ],
        "saved_searches": [
            {
                "search_id": search_id,
                "route": choice(["movies", "commentaries"] * 5 + ["songs"]),
                "term": term,
                "commentary_type": choice([None, None, "", "long"]),
                "language": choice([None, None, "", "Hindi"]),
                "page_skip": choice([None, None, 0, 0, 2, 2, -1, (1 << 31) - 1]),
                "page_limit": choice([None, None, 1, 3, 100, 100, 0, 101]),
            }
            for search_id, term in enumerate(SEARCH_TERMS * 5)
        ],
        "movie_files": _generate_file_rows(random, 220, _generate_movie_file),
        "record_files": [
            file_row
            | {"table_name": choice([None, None, "yaml_data", "Awards/2024", ""])}
            for file_row in _generate_file_rows(random, 160, _generate_record_file)
        ],
        "yaml_data": [
            {
                "id": record_id,
                "title": choice([None, "Stored"]),
                "plays": choice([None, 3]),
                "rating": choice([None, 4.5]),
                "restored": choice([None, True, False]),
                "tags": choice([None, '["old"]']),
                "shelf": choice([None, "A-1"]),
            }
            for record_id in ("1", "2", "p3", "8", "", "untouched")
        ],
    }
