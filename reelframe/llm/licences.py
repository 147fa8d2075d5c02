"""Licence detection by the digest of canonicalized text, using only built-in Spark expressions.

Canonicalization ignores what the SPDX matching guidelines treat as immaterial: case, whitespace,
punctuation, list markers, copyright lines and variant spellings. Any other difference, even a
single word, prevents a match. The join uses only digests, so no text is shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.columns import bind_once, named, text_or_empty
from reelframe.llm.licence_texts import get_standard_texts
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import stage
from reelframe.sources.tables import literal_path, create_small_dataframe

# Maps the stem of each variant spelling to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_SIGN = r"(?:©|\(c\))"
_YEAR = r"(?:[0-9]{4}|[<\[{]y)"

# A copyright statement runs to the end of its line, or to where the terms begin on that line.
_LICENCE_STATEMENT = r"(?:this \w+ is )?(?:licensed|released|distributed) under"
_TERMS_START = f"permission is|redistribution and|{_LICENCE_STATEMENT}"
_COPYRIGHT = (
    rf"(?:copyright[ :]*+(?:{_COPYRIGHT_SIGN}|{_YEAR})|©|\(c\) *+{_YEAR}).*?(?=$|{_TERMS_START})"
    rf"(?:\n{_LINE_PREFIX}all rights reserved\.?)?"
)
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z])[.)] (?=\s*+\p{L})"
_IGNORED_TEXT_PATTERN = rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})"


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize a text, keeping only letters, digits and line breaks."""
    lowercased = F.lower(F.regexp_replace(text, r"\r\n?", "\n"))
    normalized = reduce(
        lambda column, pair: F.replace(column, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        lowercased,
    )
    return F.regexp_replace(
        F.regexp_replace(normalized, _IGNORED_TEXT_PATTERN, ""),
        r"[^\p{L}\p{N}\n]++",
        "",
    )


def _digest(lines: Column) -> Column:
    return F.unhex(F.sha2(F.replace(lines, F.lit("\n")), 256))


def load_standard_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for common licences, file headers and one-line notices."""
    return create_small_dataframe(
        spark, get_standard_texts(), "licence string, text string"
    )


def read_licence_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``licence`` and ``text`` from a directory of files named like ``Apache-2.0.txt``."""
    files_df = spark.read.text(literal_path(directory), wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(licence.alias("licence"), F.col("value").alias("text"))


def compute_licence_digests(reference_df: DataFrame) -> DataFrame:
    """Map each ``digest`` to its first ``licence`` by code point, ignoring null and blank rows."""
    canonical_df = reference_df.select(
        "licence", canonicalize_lines(F.col("text")).alias("lines")
    )
    valid_df = canonical_df.filter(
        F.col("licence").isNotNull() & F.col("lines").rlike(r"[^\n]")
    )
    return valid_df.groupBy(_digest(F.col("lines")).alias("digest")).agg(
        F.min("licence").alias("licence")
    )


def scan_licences(
    docs_df: DataFrame,
    reference_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``digest``, ``licence`` and ``licences`` of each document.

    ``digest`` is the SHA-256 of the full canonicalized text, and ``licence`` is the licence in
    ``reference_df`` with the same digest, or null. ``licences`` is the sorted, distinct list of
    licences that match the full text, a whole paragraph or a whole line.

    Null and empty texts match nothing. Rows are deduplicated by id and digest, treating null ids as
    equal. Other columns are ignored, and empty input gives empty output.
    """

    def compute_segment_digests(lines: Column) -> Column:
        segments = F.array_remove(
            F.concat(F.split(lines, "\n\n+"), F.split(lines, "\n")), ""
        )
        return F.transform(
            F.array_distinct(F.concat(F.array(lines), segments)), _digest
        )

    hashed_df = docs_df.select(
        named(id_col).alias("id"),
        bind_once(
            canonicalize_lines(text_or_empty(text_col)), compute_segment_digests
        ).alias("all"),
    )
    # explode_outer stops Spark from inferring a filter that would compute every digest twice.
    segments_df = hashed_df.select(
        "id", F.col("all")[0].alias("entire"), F.explode_outer("all").alias("digest")
    )
    joined_df = skew_join(
        segments_df, stage(compute_licence_digests(reference_df)), "digest", "left"
    )
    is_full_text = F.col("digest") == F.col("entire")
    doc_licences_df = (
        joined_df.filter(is_full_text | F.col("licence").isNotNull())
        .groupBy("id", "entire")
        .agg(
            F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )
    digest = F.lower(F.hex("entire")).alias("digest")
    return doc_licences_df.select(
        F.col("id").alias(id_col), digest, "licence", "licences"
    )
