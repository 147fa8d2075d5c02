"""Weakly supervised quality classifier (based on Ratner et al., "Data programming", 2016).

Overlapping heuristic labelling functions vote on every document, so no manual labels are needed.
Expectation-maximisation estimates each function's accuracy from their agreement, which turns the
votes into probabilistic labels. These train a linear classifier over hashed features, which can
also score texts on which every labelling function abstains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.batches import to_struct_array, map_text_chunks, find_run_starts
from reelframe.llm.columns import named, hash_uniform, expand_struct
from reelframe.llm.linear import BAG_SCHEMA, Bags, extend_hash, fit_logistic, sigmoid
from reelframe.llm.sampling import bounded_stratified_sample
from reelframe.llm.text_views import FlattenedChars, FlattenedWords
from reelframe.plans.staging import stage

SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 16_000_000
MIN_SCORE = 0.5
HASH_BITS = 17

# Accuracy estimation collects up to 3**n distinct vote patterns to the driver for n functions.
MAX_LABELLING_FUNCTIONS = 12

# Prior accuracy of each labelling function, and the weight of that prior as a pseudo-count.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.75, 4
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_PASSES, _TOLERANCE = 500, 1e-9

# Signals computed as the fraction of a text's words that match a pattern.
_WORD_PATTERNS = {
    "symbol_share": r"[#*$%&|<>=~^_{}\\\x{FFFD}]",
    "plain_share": r"""^[("'«“‘¿¡]?\pL[\pL\pM'’-]*[)"'»”’]?[.,;:!?।]?$""",
    "shouting_share": r"^[^\p{Ll}]*\p{Lu}\p{Lu}[^\p{Ll}]*$|[!?][!?]",
    "sentence_share": r"""[\pL\pM][)"'»”’]?[.!?।。]["'»”’]?$""",
}
SIGNALS = ("n_words", *_WORD_PATTERNS, "stutter_share", "echo_share", "variety")


@dataclass(frozen=True)
class LabellingFunction:
    """SQL predicates over ``SIGNALS`` that vote good or bad. Abstains if neither holds."""

    name: str
    good: str = "false"
    bad: str = "false"


_PROSE_CONDITION = "plain_share > 0.8"

LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", bad="symbol_share > 0.15"),
    LabellingFunction("shouting", bad="shouting_share > 0.3"),
    LabellingFunction("stutter", bad="stutter_share > 0.25"),
    LabellingFunction(
        "plain_words",
        good=f"{_PROSE_CONDITION} AND variety > 0.75",
        bad="plain_share < 0.65",
    ),
    LabellingFunction(
        "variety", good=f"{_PROSE_CONDITION} AND variety > 0.85", bad="variety < 0.7"
    ),
    LabellingFunction(
        "echoes",
        good=f"{_PROSE_CONDITION} AND n_words >= 20 AND echo_share < 0.1",
        bad="echo_share > 0.5",
    ),
    LabellingFunction(
        "sentences",
        good=f"{_PROSE_CONDITION} AND stutter_share < 0.1 AND sentence_share BETWEEN 0.02 AND 0.25",
        bad="n_words >= 20 AND sentence_share NOT BETWEEN 0.01 AND 0.4",
    ),
)


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = FlattenedWords(texts)
    word_counts = np.maximum(words.counts, 1)
    pattern_fractions = {
        name: words.total(pc.match_substring_regex(words.distinct, pattern))
        / word_counts
        for name, pattern in _WORD_PATTERNS.items()
    }
    repeat_distances = words.since_last_use()
    return to_struct_array(
        n_words=words.counts.astype(float),
        **pattern_fractions,
        stutter_share=words.count(repeat_distances == 1) / word_counts,
        echo_share=words.count(words.in_repeated_window(4)) / word_counts,
        # Heaps' law exponent: vocabulary size grows as a power of the word count.
        variety=np.log1p(words.count(repeat_distances == 0)) / np.log1p(word_counts),
    )


def with_votes(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``SIGNALS`` columns and ``votes``: 1 (good), -1 (bad) or 0 (abstain) per labeller."""
    result_type = f"struct<{', '.join(f'{name}: double' for name in SIGNALS)}>"
    signals_df = expand_struct(
        docs, map_text_chunks(named(text_col), result_type, lambda: _compute_signals)
    )
    votes = (
        F.when(F.expr(labeller.bad), -1).when(F.expr(labeller.good), 1).otherwise(0)
        for labeller in labellers
    )
    return signals_df.withColumn("votes", F.array(*votes))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy when it votes, from distinct vote patterns and their counts.

    Assumes that labellers make independent errors and are no worse than chance. Class priors are
    equal, so that a single vote for the minority class still counts.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    vote_counts = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_PASSES):
        p_good = sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        expected_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        new_accuracy = np.clip(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / vote_counts,
            *_ACCURACY_RANGE,
        )
        if np.abs(new_accuracy - accuracy).max() < _TOLERANCE:
            break
        accuracy = new_accuracy
    return accuracy


def posterior(accuracies: Sequence[float]) -> Column:
    """Return the probability that a document is good, given its ``votes``."""
    log_odds = sum(
        F.col("votes")[i] * float(np.log(accuracy / (1 - accuracy)))
        for i, accuracy in enumerate(accuracies)
    )
    return 1 / (1 + F.exp(-log_odds))


def _character_class(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first, second-last and last characters."""
    characters = FlattenedChars(words)
    char_classes = characters.map(_character_class)
    first = find_run_starts(characters.owners)
    last = first + np.diff(first, append=len(char_classes)) - 1
    hashes = np.ones(len(words), np.uint32)
    for positions in (first, np.maximum(first, last - 1), last):
        hashes = extend_hash(hashes, char_classes[positions])
    return hashes


def extract_word_features(texts: pa.Array) -> Bags:
    """Extract hashed features: words, word-shape bigrams and log-bucketed repeat distances."""
    words = FlattenedWords(texts)
    lowercased = pc.utf8_lower(words.distinct).cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, lowercased), np.uint32, len(lowercased)
    )
    shapes = _hash_word_shapes(words.distinct)[words.codes]
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[find_run_starts(words.owners)] = 0
    recency = np.frexp(np.minimum(words.since_last_use(), 256))[1].astype(np.uint32)
    hashes = (
        word_hashes[words.codes],
        extend_hash(prev_shapes, shapes),
        extend_hash(np.uint32(256), recency),
    )
    occurrences = [(words.owners, hashed >> (32 - HASH_BITS)) for hashed in hashes]
    return Bags.count(len(texts), HASH_BITS, occurrences)


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies and the weights of the linear classifier."""

    accuracies: dict[str, float]
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> QualityModel:
    """Estimate the labellers' accuracies from all documents, then fit the classifier.

    Training uses deduplicated, untruncated texts whose posterior is not 0.5. ``sample_rows`` and
    ``sample_chars`` limit the sample and are split evenly between the two classes. If the sample is
    empty, all weights are zero.
    """
    if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"expected 1 to {MAX_LABELLING_FUNCTIONS} labellers, got {len(labellers)}"
        )
    texts = docs.select(named(text_col).alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    votes_df = with_votes(texts, labellers).select(
        "digest", F.length("text").alias("size"), "votes"
    )
    votes_df = stage(votes_df)
    vote_patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in vote_patterns]).reshape(
        -1, len(labellers)
    )
    accuracies = estimate_accuracies(
        votes, np.array([row["count"] for row in vote_patterns])
    )

    p_good = posterior(accuracies)
    labelled_df = votes_df.filter(p_good != 0.5).select(
        (p_good > 0.5).alias("stratum"),
        F.struct("digest", "size", p_good.alias("good")).alias("example"),
    )
    sample_df = bounded_stratified_sample(
        labelled_df, sample_rows // 2, F.col("example.size"), sample_chars // 2
    )
    sampled_texts = texts.join(
        F.broadcast(stage(sample_df.select("example.*"))), "digest"
    )

    def featurize(texts: pa.Array) -> pa.Array:
        return extract_word_features(texts).to_arrow()

    features = map_text_chunks(F.col("text"), BAG_SCHEMA, lambda: featurize).alias(
        "bag"
    )
    deduplicated_df = sampled_texts.dropDuplicates(["digest"]).withColumn(
        "draw", hash_uniform(F.col("text"))
    )
    train_table = (
        deduplicated_df.select("draw", "good", features).toArrow().sort_by("draw")
    )
    weights = np.zeros((1, 1 << HASH_BITS), np.float32)
    if len(train_table):
        targets = train_table["good"].to_numpy()[:, None]
        weights = fit_logistic(
            train_table["bag"].combine_chunks(),
            targets,
            np.ones(len(train_table)),
            HASH_BITS,
        )
    names = [labeller.name for labeller in labellers]
    return QualityModel(dict(zip(names, accuracies.tolist())), weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and a ``kept`` flag.

    ``kept`` is true when ``score >= min_score``. A text that is null or has no words scores 0. Rows
    are scored independently, without a shuffle, so duplicates are preserved and empty input gives
    empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_word_features(texts)
        return pa.array(
            sigmoid(features.margins(model.weights)[:, 0]) * (features.sizes > 0)
        )

    scored_df = docs.withColumn(
        "score", map_text_chunks(named(text_col), "double", lambda: score_batch)
    )
    return scored_df.withColumn("kept", F.col("score") >= min_score)
