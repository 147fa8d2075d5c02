"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources.tables import create_small_dataframe, get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    *(
        "_fields",
        "_source",
        "_rates",
        "_identity",
        "_group",
        "_their__source",
        "a.b `c`",
    ),
    *(
        "key",
        "head",
        "row",
        "word",
        "pos",
        "id",
        "count",
        "member",
        "example",
        "stratum",
        "draw",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_stored_rows(dataset, table: str = "documents") -> list[dict]:
    return pq.read_table(get_table_path(dataset.folder, table)).to_pylist()


def prose(
    seed: int, words: int = 120, syllables: str = "ta ne ri so mu ka lo vi de an"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_list = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(word_list[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_dataframe(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENTS_SCHEMA
    )


def create_numbered_documents(spark: SparkSession, texts) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))


LONG_TEXT = prose(99, words=70_000)

# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "en", None),
    (None, prose(1), "en", "web"),
    (5, prose(2), "en", "news"),
    (5, prose(2), "en", "news"),
    (6, prose(3), None, None),
    (6, prose(4), "en", "web"),
    (7, LONG_TEXT, "en", "web"),
    (None, None, None, None),
]
