"""A full set of small input tables with hot keys, duplicates, ties and edge cases.

All texts, queries, users and grades are synthetic test data. Malformed values are intentional.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 12, tzinfo=UTC)

LONG_WORD = "pneumonoultramicroscopicsilicovolcano"
WORDS = """
love night rain forever lover lovely dawn road fire sky moon gold sea stone river rivet ember wind mill harbor
été straße niño ночь ночью ａｌ 🎵 la na oh go ox thistle saddle copper kettle orchard anchor ribbon chalk
""".split()
FILLERS = [
    "the",
    "and",
    "don't",
    "we'll",
    "I'm",
    "he'd",
    "it’s",
    "till",
    "well-known",
    "LOVE,",
    "«été»",
    "\n",
    "\r\n",
    "\t",
]

DUPLICATE_TEXT = (
    "Copper Kettle\n\ncopper kettle on the fire, fire\nlove the rain and copper moon\n"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?! ...",
    "Don't! Can't, won't.",
    "The and since",
    "la la la la",
    "la la",
    "\nno title here, only rain\r\n",
    "\ufeffLove\u00a0forever\x0bnight\x0cday",
    f"shouldn't've O'Reilly café's {LONG_WORD} {'z' * 300}",
    "zyzzyva",
]
EDGE_CASE_QUERIES = [
    None,
    "",
    " \t ",
    "love forever",
    "forever love love",
    "Love",
    "love,",
    "the",
    "\x1blove\x01 ra\x1bin",
    "love\u00a0forever",
    "la la",
    "la la la",
    "copper kettle",
    "copper kettle on the fire fire",
    "copper nosuchword",
    "+copper rain",
    "+rain copper -moon",
    "+love +night fire",
    "copper -fire",
    "love -copper",
    "-love",
    "+love -love",
    "+love love",
    "+ - ++love --rain sea",
    "+nosuchword love",
    "lov*",
    "lov* love love* lo* rain",
    "* ** r* Lov* ноч*",
    "lvoe nigth rainn ote ночю 🎵🎵 q",
    f"{LONG_WORD[1:-1]} x{LONG_WORD}x {LONG_WORD.replace('o', '0', 3)} {'z' * 150}y{'z' * 150}",
]

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FILE_FIELDS = {"doc_name": _TEXT, "doc_path": _TEXT, "raw_text": _TEXT}
SCHEMAS = {
    "song_files": {
        "doc_id": _ID,
        **_FILE_FIELDS,
        "artist_id": _ID,
        "lang": _TEXT,
        "genre": _TEXT,
        "modified_at": _TIME,
    },
    "song_changes": {
        "change_id": _ID,
        "doc_id": _ID,
        "op": _TEXT,
        **_FILE_FIELDS,
        "changed_at": _TIME,
        "received_at": _TIME,
    },
    "search_queries": {
        "query_id": _ID,
        "user_id": _ID,
        "query_text": _TEXT,
        "lang": _TEXT,
        "max_docs": _INT,
        "page_no": _INT,
        "submitted_at": _TIME,
        "received_at": _TIME,
    },
    "review_tokens": {
        "review_id": _ID,
        "song_id": _ID,
        "user_id": _ID,
        "document": pa.list_(_TEXT),
        "stars": _INT,
        "origin": pa.struct({"device": _TEXT, "build": _INT}),
    },
    "coded_verses": {"verse_id": _ID, "word_codes": pa.list_(_ID), "lang": _TEXT},
    "keyword_weights": {
        "song_id": _ID,
        "title": _TEXT,
        "file_path": _TEXT,
        "keyword": _TEXT,
        "weight": pa.float64(),
    },
    "relevance_grades": {
        "query_id": _ID,
        "doc_id": _ID,
        "assessor_id": _ID,
        "grade": _INT,
    },
    "saved_searches": {"search_id": _ID, "query_text": _TEXT, "min_rank": pa.float64()},
    "stop_lists": {"lang": _TEXT, "word": _TEXT},
    "word_synonyms": {"word": _TEXT, "other_word": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "benchmark": {"item_id": _ID, "text": _TEXT},
}


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all tables to ``output_dir`` as Parquet, using a fixed seed for deterministic data."""
    for name, rows in _make_rows(Random(7)).items():
        write_rows(output_dir / f"{name}.parquet", name, [] if empty else rows)
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet with the schema of ``table_name``. Missing trailing values become null."""
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _make_rows(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_words(n: int) -> list[str]:
        return rng.choices(WORDS, [1 / (rank + 2) for rank in range(len(WORDS))], k=n)

    def random_text() -> str:
        tokens = random_words(rng.randint(2, 18)) + rng.choices(FILLERS, k=5)
        return " ".join(rng.sample(tokens, len(tokens)))

    def random_timestamp() -> datetime:
        return START + timedelta(minutes=30 * rng.randrange(6 * 48))

    def random_delay() -> timedelta:
        return timedelta(
            hours=choice([0, 0, 0, 1, 24, 70]), microseconds=choice([0, 0, 1])
        )

    def random_lang() -> str | None:
        return choice(["en", "en", "en", "de", "EN", "", None])

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::6], len(rows) + len(rows[::6]))

    texts = (
        [DUPLICATE_TEXT] * 50
        + [f"{DUPLICATE_TEXT} take{n}" for n in range(8)]
        + EDGE_CASE_TEXTS
        + [" ".join(random_words(600))]
    )
    texts += [random_text() for _ in range(80)]
    doc_ids = rng.sample(range(-20, 200), len(texts))
    modified_times = [
        None,
        datetime(2019, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
        START,
    ]
    genres = ["folk", "folk", "rock", "", None]
    songs = [
        (
            i,
            f"{i}.txt",
            f"/songs/{i}.txt",
            raw_text,
            choice([1, 1, 1, 2, 3, i, None]),
            random_lang(),
            choice(genres),
            choice(modified_times),
        )
        for i, raw_text in zip(doc_ids, texts)
    ]

    def random_song_id() -> int:
        return choice(
            [
                doc_ids[0],
                choice(doc_ids),
                choice(doc_ids),
                choice(doc_ids),
                rng.randrange(300, 306),
            ]
        )

    def make_change_row(change_id: int) -> tuple:
        op = choice(["put"] * 6 + ["delete"] * 2 + ["DELETE", None])
        changed_at = random_timestamp().replace(hour=choice([0, 23]), minute=0)
        payload = (
            choice(["new.txt", None]),
            "/new",
            choice([random_text(), random_text(), choice(EDGE_CASE_TEXTS)]),
        )
        return (
            change_id,
            random_song_id(),
            op,
            *((None,) * 3 if op == "delete" else payload),
            changed_at,
            changed_at + random_delay(),
        )

    def make_query_row(query_id: int, query_text: str | None) -> tuple:
        submitted_at = random_timestamp()
        paging_values = [None, None, None, 1, 2, 3, 40, 0, -1, 2**31 - 1]
        options = (
            choice([None, None, random_lang()]),
            choice(paging_values),
            choice(paging_values),
        )
        return (
            query_id,
            choice([1, 1, 2, query_id, None]),
            query_text,
            *options,
            choice([submitted_at] * 9 + [None]),
            submitted_at + random_delay(),
        )

    def random_tokens(vocabulary: list) -> list | None:
        return choice(
            [
                None,
                [],
                vocabulary[:2],
                *(rng.choices(vocabulary, k=rng.randint(1, 12)) for _ in range(6)),
            ]
        )

    def make_keyword_weight_row() -> tuple:
        song_id = choice([random_song_id()] * 12 + [None])
        weight = choice(
            [0.1, 0.2, 0.3, 1.0, 1.0, 2.5, 7.0] * 3
            + [0.0, -4.0, None, math.nan, math.inf, -math.inf]
        )
        keyword = choice(random_words(12) + ["", "Love", None])
        return (
            song_id,
            choice([f"Song {song_id}"] * 12 + ["Other", None]),
            choice(["/a"] * 12 + [None]),
            keyword,
            weight,
        )

    query_texts = (
        EDGE_CASE_QUERIES
        + ["love"] * 40
        + [" ".join(random_words(rng.randint(1, 4))) for _ in range(60)]
    )
    review_words = ["great", "song", "The", " the", "the!", "don't", "", None]
    origins = [None, {"device": "phone", "build": 1}, {"device": None, "build": None}]
    reviews = [
        (
            i,
            choice([random_song_id()] * 9 + [None]),
            choice([1, i % 9, i % 9, None]),
            random_tokens(review_words),
            choice([1, 4, 5, None]),
            choice(origins),
        )
        for i in range(90)
    ]
    return {
        "song_files": songs,
        "song_changes": shuffle_with_duplicates(
            [make_change_row(i) for i in range(70)]
        ),
        "search_queries": shuffle_with_duplicates(
            [
                make_query_row(i, query_text)
                for i, query_text in enumerate(query_texts, start=-3)
            ]
        ),
        "review_tokens": shuffle_with_duplicates(reviews),
        "coded_verses": [
            (i, random_tokens([2**40, -1, 0, 7, 8, None]), random_lang())
            for i in range(30)
        ],
        "keyword_weights": shuffle_with_duplicates(
            [make_keyword_weight_row() for _ in range(300)]
        ),
        "relevance_grades": shuffle_with_duplicates(
            [
                (
                    rng.randrange(-3, 140, 2),
                    random_song_id(),
                    1,
                    choice([0, 1, 2, 3, 3, 9, -1, None]),
                )
                for _ in range(1500)
            ]
        ),
        "saved_searches": [
            (i, query_text, choice([None, 0.0, 2.0, math.nan]))
            for i, query_text in enumerate(EDGE_CASE_QUERIES * 2)
        ],
        "stop_lists": [
            (None, "The"),
            (None, "the"),
            ("en", "LOVE"),
            ("de", "rain"),
            ("", "fire"),
            ("en", " sky"),
            ("en", None),
            (None, ""),
        ],
        "word_synonyms": [
            ("love", "lover"),
            ("love", "lover"),
            ("lover", "love"),
            ("rain", "rain"),
            ("Love", "sea"),
            ("sky", "moon river"),
            ("night", None),
            (None, "dawn"),
            ("fire", "ember"),
            ("ember", "gold"),
        ],
        "documents": [
            (i, raw_text, random_lang(), choice(["news", "web", None]))
            for i, raw_text in enumerate(texts[45:100])
        ],
        "benchmark": list(
            enumerate(EDGE_CASE_QUERIES[:14] + [" ".join(random_words(40))])
        ),
    }
