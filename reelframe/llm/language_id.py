"""Language identification by error-correcting output codes.

Each language gets a codeword, and one binary classifier over character n-grams is trained per bit
(Dietterich and Bakiri, JAIR 1995). Decoding selects the codeword with the lowest loss, weighting
each bit by its accuracy for that language (Escalera, Pujol and Radeva, TPAMI 2010). This tolerates
a few bit errors, and a text that lies between two codewords is flagged as ambiguous.
"""

import unicodedata
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.batches import to_struct_array, map_text_chunks
from reelframe.llm.columns import named, expand_struct
from reelframe.llm.linear import BAG_SCHEMA, Bags, extend_hash, fit_logistic, sigmoid
from reelframe.llm.sampling import bounded_stratified_sample, fit_on_executor
from reelframe.llm.text_views import FlattenedChars

UNDETERMINED = "und"

SAMPLE_ROWS = 20_000
SAMPLE_CHARS = 8_000_000
MIN_MARGIN = 0.2

MAX_NGRAM_LENGTH = 3
HASH_BITS = 16

# Up to this many languages, use an exhaustive code with one bit per possible binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 5
_BITS_PER_DOUBLING = 6
_NUM_CANDIDATE_CODES = 200


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a code matrix with one row per language and large pairwise Hamming distances."""
    if num_languages == 1:
        return np.ones((1, 1), bool)
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [
            (True, *rest) for rest in product((False, True), repeat=num_languages - 1)
        ]
        return np.array(splits[:-1]).T

    def score_separation(code: np.ndarray) -> tuple[float, int]:
        signs = np.where(code, 1.0, -1.0)
        similarities = (signs @ signs.T)[np.triu_indices(num_languages, 1)]
        return -similarities.max(), -int((similarities == similarities.max()).sum())

    rng = np.random.default_rng(0)
    num_bits = _BITS_PER_DOUBLING * (num_languages - 1).bit_length()
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 == 0, num_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_NUM_CANDIDATE_CODES)),
        key=score_separation,
    )


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def extract_char_ngrams(texts: pa.Array) -> Bags:
    """Extract hashed lowercase 1- to 3-grams, collapsing each non-letter run to one boundary."""
    characters = FlattenedChars(pc.binary_join_element_wise(" ", texts, " ", ""))
    letters = characters.map(_normalize_letter)
    row_indices = characters.owners
    keep_mask = letters > 0
    keep_mask[1:] |= (letters[:-1] > 0) | (row_indices[1:] != row_indices[:-1])
    keep_mask[0] = True
    letters = letters[keep_mask]
    row_indices = row_indices[keep_mask]

    occurrences = []
    hashes = np.ones(len(letters) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = extend_hash(hashes[:-1], letters[offset:])
        same_row = row_indices[: len(hashes)] == row_indices[offset:]
        occurrences.append(
            (row_indices[offset:][same_row], hashes[same_row] >> (32 - HASH_BITS))
        )
    return Bags.count(len(texts), HASH_BITS, occurrences)


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``reliability`` have one row per language; ``weights`` has one row per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(
        self, bit_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best language's index, score and margin, given each bit's probability of 1.

        The score is one minus the weighted loss. The margin is the loss gap to the runner-up,
        normalized by the distance between their codewords: 0 at the midpoint and 1 at the best one.
        """
        ones_cost = self.reliability * ~self.code
        zeros_cost = self.reliability * self.code
        losses = bit_probs @ ones_cost.T + (1 - bit_probs) @ zeros_cost.T
        top_two = np.argsort(losses.round(12), axis=1, kind="stable")[:, :2]
        best, runner_up = top_two[:, 0], top_two[:, -1]
        top_losses = np.take_along_axis(losses, top_two, axis=1)
        distance = (self.code[best] != self.code[runner_up]).mean(axis=1)
        margin = np.divide(
            top_losses[:, -1] - top_losses[:, 0],
            distance,
            np.ones(len(best)),
            where=distance > 0,
        )
        return (
            best,
            (1 - top_losses[:, 0]).clip(0, 1).round(9),
            margin.clip(0, 1).round(9),
        )


def _fit_bit_classifiers(table: pa.Table) -> LanguageModel:
    """Fit one classifier per bit, with ``grams`` as features and ``stratum`` as the language."""
    if not len(table):
        zero_weights = np.zeros((1, 1 << HASH_BITS), np.float32)
        return LanguageModel(
            (UNDETERMINED,), generate_codewords(1), np.ones((1, 1)), zero_weights
        )

    table = table.sort_by([("stratum", "ascending"), ("draw", "ascending")])
    languages, labels, counts = np.unique(
        table["stratum"], return_inverse=True, return_counts=True
    )
    bags = table["grams"].combine_chunks()
    code = generate_codewords(len(languages))
    # Upweight rare languages, but not so much that a spurious label competes with a real one.
    weights = fit_logistic(bags, code[labels], counts[labels] ** -0.5, HASH_BITS)

    num_correct = np.zeros(code.shape)
    np.add.at(
        num_correct,
        labels,
        (Bags.from_arrow(bags).margins(weights) > 0) == code[labels],
    )
    accuracy = (num_correct + 1) / (counts[:, None] + 2)
    return LanguageModel(
        tuple(languages), code, accuracy / accuracy.sum(1, keepdims=True), weights
    )


def train_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Train a model on the labelled rows whose text contains a letter; other rows are ignored.

    The classifiers are fitted on a sample of distinct, untruncated texts. The ``sample_rows`` and
    ``sample_chars`` limits are split evenly across languages, with at least one text per language.
    If there are no valid rows, the model only predicts ``und``.
    """
    examples_df = labelled_df.select(
        named(lang_col).cast("string").alias("stratum"),
        named(text_col).alias("example"),
    ).filter(F.col("stratum").isNotNull() & F.col("example").rlike(r"\p{L}"))
    num_labels = max(1, labelled_df.agg(F.count_distinct(named(lang_col))).first()[0])
    sample_df = bounded_stratified_sample(
        examples_df,
        max(1, sample_rows // num_labels),
        F.length("example"),
        max(1, sample_chars // num_labels),
    )

    def featurize(texts: pa.Array) -> pa.Array:
        return extract_char_ngrams(texts).to_arrow()

    ngrams = map_text_chunks(F.col("example"), BAG_SCHEMA, lambda: featurize).alias(
        "grams"
    )
    features_df = sample_df.select("stratum", "draw", ngrams)
    return LanguageModel(
        **fit_on_executor(features_df, lambda table: vars(_fit_bit_classifiers(table)))
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``ambiguous``, based only on the full text.

    A text is ambiguous if its margin is below ``min_margin``; ties go to the first language in code
    point order. A null text, or one without a letter, is ``und`` with score and margin 0 and is not
    ambiguous. Rows are scored independently, without a shuffle, so duplicates are preserved and
    empty input gives empty output.
    """

    def predict(texts: pa.Array) -> pa.Array:
        best, score, margin = model.decode(
            sigmoid(extract_char_ngrams(texts).margins(model.weights))
        )
        predictions = pa.array(model.languages).take(best)
        is_identified = pc.and_(
            pc.match_substring_regex(texts, r"\pL"),
            pc.not_equal(predictions, UNDETERMINED),
        )
        return to_struct_array(
            lang_pred=pc.if_else(is_identified, predictions, UNDETERMINED),
            score=pc.if_else(is_identified, score, 0.0),
            margin=pc.if_else(is_identified, margin, 0.0),
            ambiguous=pc.and_(is_identified, margin < min_margin),
        )

    result_type = (
        "struct<lang_pred: string, score: double, margin: double, ambiguous: boolean>"
    )
    return expand_struct(
        docs_df, map_text_chunks(named(text_col), result_type, lambda: predict)
    )
