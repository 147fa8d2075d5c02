"""Text quality filters based on token statistics from public tokenizers.

Low-quality text tokenizes abnormally: noise and markup have few characters per token, broken
encodings fall back to raw bytes, and repetitive text uses few distinct tokens. Normal values depend
on the language, so each metric is checked against bounds fitted to the corpus for the same language
and script.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.batches import to_list_array, to_struct_array, map_text_chunks
from reelframe.llm.columns import named, unique_column_name, expand_struct
from reelframe.llm.linear import Bags
from reelframe.llm.text_views import FlattenedChars, FlattenedWords
from reelframe.llm.vocabularies import Vocabulary
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import stage

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_GROUP_DOCS = 10
NO_SCRIPT = "NONE"

# The entropy of prose grows logarithmically with its length, up to about this many tokens.
_ENTROPY_TOKENS = 512
_CACHE_BYTES = 24 << 20


@dataclass(frozen=True)
class Tolerance:
    """The allowed deviation of a metric from its group's median.

    The margin is ``spreads`` times the spread, but at least a fraction of the median (``below`` or
    ``above``) plus ``slack``, so that near-duplicates cannot tighten the bounds until ordinary
    texts fail. A side set to ``None`` is not checked. The spread is twice the distance from the
    median to the nearer quartile, since low-quality texts may skew the other one.
    """

    below: float | None
    above: float | None
    slack: float = 0.0
    spreads: float = 3.5


TOLERANCES = {
    "chars_per_token": Tolerance(below=0.15, above=0.4),
    "byte_fallback_share": Tolerance(below=None, above=0.5, slack=0.05),
    "token_entropy": Tolerance(below=0.08, above=0.4, spreads=1.5),
}

_METRICS_SCHEMA = f"""struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,
    n_repeat_words: bigint, script: string,
    {", ".join(f"{m}: array<double>" for m in TOLERANCES)}>"""


class _TokenMetricsCalculator:
    """Computes token metrics for one vocabulary, with a bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode, self._is_fallback = vocabulary.open()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_ids = pa.array(self._encode(uncached_words.to_pylist()), self._ids.type)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def measure(
        self, words: FlattenedWords, char_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        ids = self._ids_of(words.distinct)
        token_counts = words.total(pc.list_value_length(ids))
        occurrences = (
            np.repeat(np.arange(len(token_counts)), token_counts),
            ids.take(words.codes).flatten().to_numpy(),
        )
        bags = Bags.count(
            len(token_counts), len(self._is_fallback).bit_length(), [occurrences]
        )
        entropy = bags.row_sums(-bags.shares * np.log2(bags.shares))
        effective_lengths = np.maximum(
            token_counts * _ENTROPY_TOKENS / (token_counts + _ENTROPY_TOKENS), 2
        )
        return {
            "chars_per_token": char_counts / np.maximum(token_counts, 1),
            "byte_fallback_share": bags.row_sums(
                bags.shares * self._is_fallback[bags.features]
            ),
            "token_entropy": entropy / np.log2(effective_lengths),
        }


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most common script, using the first word of its letters' Unicode names."""
    script_ids = {NO_SCRIPT: 0}

    def get_script_id(char: str) -> int:
        name = unicodedata.name(char, NO_SCRIPT) if char.isalpha() else NO_SCRIPT
        return script_ids.setdefault(name.split()[0], len(script_ids))

    chars = FlattenedChars(texts)
    char_scripts = chars.map(get_script_id)
    flat_indices = chars.owners * len(script_ids) + char_scripts
    scores = 2 * np.bincount(
        flat_indices, minlength=len(texts) * len(script_ids)
    ).reshape(len(texts), -1)
    scores[:, 0] = 1
    script_names = sorted(script_ids)
    return pa.array(script_names).take(
        scores[:, [script_ids[name] for name in script_names]].argmax(axis=1)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], text_col: str = "text"
) -> DataFrame:
    """Add basic counts, ``base_failed``, ``script`` and the token metrics, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a repeated 8-gram). A text fails the base rules if it has fewer than 20 words or more than
    30% of its words are in repeated 8-grams.

    ``chars_per_token``, ``byte_fallback_share`` and ``token_entropy`` hold one value per
    vocabulary, computed as if words were separated by single spaces. Entropy is normalized by
    length, so short and long texts are comparable. A null or blank text gets zero for every metric
    and script ``NONE``.
    """

    def make_metrics_fn():
        calculators = list(map(_TokenMetricsCalculator, vocabularies))

        def compute_chunk_metrics(texts: pa.Array) -> pa.Array:
            words = FlattenedWords(texts)
            char_counts = words.total(pc.utf8_length(words.distinct))
            vocab_metrics = [
                calculator.measure(words, char_counts) for calculator in calculators
            ]
            return to_struct_array(
                n_words=words.counts,
                word_chars=char_counts,
                n_symbols=words.total(
                    pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
                ),
                n_dup_lines=pa.array(
                    map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())
                ),
                n_repeat_words=words.count(
                    words.in_repeated_window(REPEAT_WINDOW_WORDS)
                ),
                script=_detect_dominant_scripts(texts),
                **{
                    name: to_list_array(
                        np.stack([metrics[name] for metrics in vocab_metrics], axis=1)
                    )
                    for name in TOLERANCES
                },
            )

        return compute_chunk_metrics

    metrics_df = expand_struct(
        docs, map_text_chunks(named(text_col), _METRICS_SCHEMA, make_metrics_fn)
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _group_keys(lang_col: str | None) -> list[Column]:
    """Return the group keys used to look up a text's bounds, most specific first."""
    script_key = F.array("script")
    if lang_col is None:
        return [script_key]
    language = named(lang_col).cast("string")
    return [F.when(language.isNotNull(), F.array("script", language)), script_key]


def fit_metric_bounds(
    metrics_df: DataFrame,
    lang_col: str | None = "lang",
    tolerances: dict[str, Tolerance] = TOLERANCES,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Fit ``bands`` per ``group``: ``low`` and ``high`` bounds by ``measure`` and ``vocabulary``.

    A group is a script, or a script and language pair, with at least ``min_group_docs`` texts that
    pass the base rules. Quartiles come from a histogram of all those texts, counting exact
    duplicates once. A large share of low-quality texts biases the median, so the quartiles are
    recomputed from the values within the initial bounds.
    """
    valid_df = metrics_df.filter(~F.col("base_failed")).select(
        F.array_compact(F.array(*_group_keys(lang_col))).alias("groups"), *tolerances
    )
    unpivoted_df = (
        valid_df.distinct()
        .unpivot("groups", list(tolerances), "measure", "values")
        .select(
            "groups", "measure", F.posexplode("values").alias("vocabulary", "value")
        )
        .withColumn("group", F.explode("groups"))
    )
    group_cols = ["group", "measure", "vocabulary"]
    histogram_df = unpivoted_df.groupBy(
        *group_cols, F.round("value", 3).alias("value")
    ).count()
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("count"))
    median = F.col("q")[1]
    spread = 2 * F.least(median - F.col("q")[0], F.col("q")[2] - median)

    def compute_margin(side: str) -> Column:
        metric_margins = (
            F.when(
                F.col("measure") == name,
                F.greatest(
                    tolerance.spreads * spread, fraction * median + tolerance.slack
                ),
            )
            for name, tolerance in tolerances.items()
            if (fraction := getattr(tolerance, side)) is not None
        )
        return F.coalesce(*metric_margins, F.lit(np.inf))

    low = median - compute_margin("below")
    high = median + compute_margin("above")
    bounds = F.struct("measure", "vocabulary", low.alias("low"), high.alias("high"))
    group_window = Window.partitionBy(*group_cols)
    initial_fit_df = histogram_df.withColumns(
        {"q": quartiles.over(group_window), "docs": F.sum("count").over(group_window)}
    )
    inliers_df = initial_fit_df.filter(
        (F.col("docs") >= min_group_docs) & F.col("value").between(low, high)
    )
    refitted_df = inliers_df.groupBy(*group_cols).agg(quartiles.alias("q"))
    return refitted_df.groupBy("group").agg(
        F.sort_array(F.collect_list(bounds)).alias("bands")
    )


def apply_metric_bounds(
    metrics_df: DataFrame, bounds_df: DataFrame, lang_col: str | None = "lang"
) -> DataFrame:
    """Add ``reasons`` (the metrics that are out of bounds for any vocabulary) and ``kept``.

    Uses the bounds for the text's language, falling back to those for its script. If neither
    exists, only the base rules apply. Bounds are inclusive.
    """
    key_col = unique_column_name(metrics_df, "group")
    bounds_cols = [
        unique_column_name(metrics_df, f"bands{level}")
        for level in range(len(_group_keys(lang_col)))
    ]
    for group_key, bounds_col in zip(_group_keys(lang_col), bounds_cols):
        lookup_df = bounds_df.select(
            F.col("group").alias(key_col), F.col("bands").alias(bounds_col)
        )
        metrics_df = skew_join(
            metrics_df.withColumn(key_col, group_key), lookup_df, key_col, "left"
        )

    def flag_out_of_bounds(metric: str) -> Column:
        metric_bounds = F.filter(
            F.coalesce(*bounds_cols), lambda bounds: bounds["measure"] == metric
        )
        in_bounds = F.forall(
            metric_bounds,
            lambda bounds: F.col(metric)[bounds["vocabulary"]].between(
                bounds["low"], bounds["high"]
            ),
        )
        return F.when(~in_bounds, metric)

    flagged_df = metrics_df.withColumn(
        "reasons", F.array_compact(F.array(*map(flag_out_of_bounds, TOLERANCES)))
    )
    is_valid = ~F.col("base_failed") & (F.size("reasons") == 0)
    return flagged_df.withColumn("kept", is_valid).drop(key_col, *bounds_cols)


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Replace the text with its metrics, ``reasons`` and ``kept``, using bounds fitted to ``docs``.

    Texts are scanned once. Null and empty texts fail the base rules, and texts without a language
    use the bounds for their script. Duplicate rows are preserved, other columns may be null, and
    empty input gives empty output.
    """
    metrics_df = stage(
        compute_text_metrics(docs, vocabularies, text_col).drop(text_col)
    )
    return apply_metric_bounds(
        metrics_df, stage(fit_metric_bounds(metrics_df, lang_col)), lang_col
    )
