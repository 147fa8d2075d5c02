"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words, each distinct word is encoded once, and the token ids are joined
back by position. Word frequencies are heavily skewed, so that join has two parts. The most common
words, estimated from a sample, are broadcast and never shuffled. The remaining words, none of which
is a hot key, go through a shuffle join and are then merged into their documents by position.

The two broadcast joins (word to token ids, token id to bytes) operate on whole Arrow batches.
Creating a Spark row per word and token would cost several times as much as the rest of the job.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelframe.llm.batches import (
    to_struct_array,
    map_chunks,
    map_text_chunks,
    release_unused_memory,
)
from reelframe.llm.columns import (
    named,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from reelframe.llm.sampling import fit_on_executor
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import eager_shuffle_cleanup, scratch_scope, stage
from reelframe.session import overriding

MAX_BROADCAST_WORDS = 500_000
SAMPLE_BYTES = 128 << 20

_MAX_BROADCAST_WORD_LENGTH = 40
_JOIN_CHUNK_BYTES = 4 << 20
_PACKED_CHUNK_BYTES = 1 << 19
_COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

# A document id with more rows than this is a hot key and may need splitting across tasks.
_HOT_ID_ROWS = 1_000

# Delimits words when they are passed to Arrow. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# Every split point here is also a tokenizer split point, in any Unicode version. The tokenizer
# splits words further on its own, so encoding word by word matches encoding the whole text.
_END_PUNCTUATION = ".,;:!?"
_SPACE = r"\p{IsWhite_Space}"
_OTHER = r"\P{IsWhite_Space}"
_WORD_END_LOOKAHEAD = f"(?=[ {_END_PUNCTUATION}])"
# The first alternative is only a fast path for the most common case of the third.
_WORD_PATTERN = rf" [a-z]++{_WORD_END_LOOKAHEAD}|\n(?={_OTHER})|{_SPACE}*+(?:\p{{L}}++{_WORD_END_LOOKAHEAD}|{_OTHER}++)|{_SPACE}++"


@dataclass(frozen=True)
class ByteLevelBpe:
    """The JSON definition of a ``tokenizers`` model that can be applied word by word."""

    definition: str = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "ByteLevelBpe":
        """Load a tokenizer file, raising ``ValueError`` if it cannot be applied word by word."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            config.get("normalizer")
            or config["model"].get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        for token in config["added_tokens"]:
            has_delimiter = any(
                char.isspace() or char in _END_PUNCTUATION for char in token["content"]
            )
            if (
                has_delimiter
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
            ):
                raise ValueError(
                    f"the added token {token['content']!r} reaches across words"
                )
        return cls(definition)

    def open(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the cache: words are deduplicated, and its memory would outlive the tokenizer.
        tokenizer.model._resize_cache(0)
        return tokenizer

    def pieces(self) -> pa.Array:
        """Return the raw bytes of each token, indexed by token id.

        The vocabulary stores printable bytes as themselves and the rest as code points from U+0100.
        """
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        config = json.loads(self.definition)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, id_ in (config["model"]["vocab"] | added_tokens).items()
        }
        return pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(text_or_empty(text_col), F.lit(_WORD_PATTERN), 0)


def build_word_table(
    words_df: DataFrame, model: ByteLevelBpe, min_count: int = 1
) -> DataFrame:
    """Return each ``word`` occurring at least ``min_count`` times, with ``count`` and ``ids``."""

    def make_encoder():
        tokenizer = model.open()
        return lambda words: pa.array(
            (
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in words.to_pylist()
            ),
            pa.list_(pa.int32()),
            size=len(words),
        )

    counts_df = words_df.groupBy("word").count().filter(F.col("count") >= min_count)
    return counts_df.withColumn(
        "ids", map_text_chunks(F.col("word"), "array<int>", make_encoder)
    )


def _sample_common_words(
    docs: DataFrame, model: ByteLevelBpe, text_col: str, limit: int
) -> pa.Table:
    """Return up to ``limit`` short, repeated words from a sample, most frequent first.

    The sample covers about ``SAMPLE_BYTES`` of text.
    """
    total_bytes = docs.agg(F.sum(F.octet_length(named(text_col)))).first()[0] or 1
    sample_df = docs.sample(min(1.0, SAMPLE_BYTES / total_bytes), 0)
    words_df = sample_df.select(F.explode(_words(text_col)).alias("word"))
    word_table_df = build_word_table(
        words_df.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH), model, 2
    )
    top_words_df = word_table_df.orderBy(F.desc("count"), "word").limit(limit)
    return fit_on_executor(
        top_words_df.select("word", "ids"), lambda words: words.combine_chunks()
    )


def _identity(docs: DataFrame, id_col: str, text_col: str) -> tuple[Column, bool]:
    """Return the smallest key that joins a word back to its text, and whether it may be skewed.

    The key is shuffled with every rare word, so it includes a hash of the text only if ids are null
    or duplicated.
    """
    id_counts_df = docs.select(named(id_col).alias("id")).groupBy("id").count()
    # Disable AQE coalescing: ids compress so well that one task would aggregate millions of them.
    with overriding(docs.sparkSession, _COALESCE_SETTING, "false"):
        max_count, has_null_id = id_counts_df.selectExpr(
            "coalesce(max(count), 0)", "any(id IS NULL)"
        ).first()
    if max_count <= 1 and not has_null_id:
        return named(id_col), False
    content_hash = F.xxhash64(named(text_col)).alias("content")
    return F.struct(named(id_col).alias("id"), content_hash), max_count > _HOT_ID_ROWS


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.cumulative_sum(
        lengths.fill_null(0).to_numpy(), dtype=np.int32, include_initial=True
    )


def _lookup_word_codes(words: pa.Array, common_words: pa.ChunkedArray) -> np.ndarray:
    """Return each word's 1-based index in ``common_words``, or 0 if it is absent.

    This is a hash join whose build side is the chunk's distinct words, the smaller of the two.
    """
    dict_encoded = words.dictionary_encode()
    dict_indices = (
        pc.index_in(common_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(dict_indices >= 0)
    codes = np.zeros(len(dict_encoded.dictionary), "<u4")
    codes[dict_indices[matched]] = matched + 1
    return codes[dict_encoded.indices.to_numpy()]


def _join_common_words(
    text_col: str, common_words: Broadcast, result_type: str, result_fn: Callable
) -> Column:
    """Join each text's words to ``common_words`` and build one value per text with ``result_fn``.

    ``result_fn`` receives a chunk's flattened words, their codes (the 1-based index in
    ``common_words``, or 0 if absent), and the offsets that delimit the texts.
    """

    def join_chunk(texts: pa.Array) -> pa.Array:
        word_lists = pc.split_pattern(texts, _SEPARATOR)
        words = word_lists.flatten().view(pa.string())
        return result_fn(
            words,
            _lookup_word_codes(words, common_words.value["word"]),
            word_lists.offsets.to_numpy(),
        )

    separator = F.lit(_SEPARATOR).cast("string")
    delimited_words = F.call_function("array_join", _words(text_col), separator).cast(
        "binary"
    )
    return map_chunks(
        [delimited_words], result_type, lambda: join_chunk, _JOIN_CHUNK_BYTES
    )


def _extract_rare_words(
    words: pa.Array, codes: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    rare_indices = np.flatnonzero(
        (codes == 0) & (pc.binary_length(words).to_numpy() > 0)
    )
    offsets = np.searchsorted(rare_indices, bounds).astype(np.int32)
    positions = (rare_indices - np.repeat(bounds[:-1], np.diff(offsets))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, to_struct_array(pos=positions, word=words.take(rare_indices))
    )


def _pack_codes(_words: pa.Array, codes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress each text's codes by byte plane, which shrinks them to a third of the text size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = np.split(codes.view(np.uint8).reshape(-1, 4).T, bounds[1:-1], axis=1)
    return pa.array([compress(doc_planes.tobytes()) for doc_planes in byte_planes])


def _assemble_token_ids(
    packed_codes: pa.Array, rare_tokens: pa.ListArray, common_words: pa.Table
) -> pa.ListArray:
    """Build each text's token ids, resolving common words by code and rare words by position."""
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, packed_codes.to_pylist()
    )
    byte_planes = [np.frombuffer(raw, np.uint8).reshape(4, -1) for raw in decompressed]
    bounds = _lengths_to_offsets(
        pa.array([doc_planes.shape[1] for doc_planes in byte_planes])
    )
    codes = np.concatenate(byte_planes, axis=1).T.flatten().view("<u4")

    positions, rare_ids = rare_tokens.flatten().flatten()
    doc_starts = np.repeat(
        bounds[:-1], np.diff(_lengths_to_offsets(pc.list_value_length(rare_tokens)))
    )
    codes[doc_starts + positions.to_numpy()] = (
        1 + len(common_words) + np.arange(len(rare_ids))
    )
    lookup_chunks = pa.array([[]]), *common_words["ids"].chunks, rare_ids
    ids_per_word = pa.concat_arrays(
        [chunk.cast(pa.list_(pa.int32())) for chunk in lookup_chunks]
    ).take(codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(bounds), ids_per_word.values
    )


def _decode_token_ids(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = pieces.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(pieces)))
    ).fill_null(b"")
    text_bytes = pc.binary_join(
        pa.ListArray.from_arrays(
            _lengths_to_offsets(pc.list_value_length(ids)), token_bytes
        ),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame,
    model: ByteLevelBpe,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Replace the text column with ``ids``, matching the tokenizer's output for the whole text.

    With ``round_trip``, also add a ``decoded`` column with the result of ``decode``, computed in
    the same pass.

    Special tokens are not added, but any that appear literally in a text are encoded. Null and
    empty texts produce no token ids. All rows are preserved, including duplicate rows and those
    with null or duplicate ids, and empty input gives empty output. ``broadcast_words`` and the
    sample used to select those words affect only the query plan, never the result.
    """
    spark = docs.sparkSession
    key_col, codes_col, rare_tokens_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "codes", "fills")
    )
    with eager_shuffle_cleanup(spark), scratch_scope() as stage_in_outer_scope:
        join_key, may_be_skewed = _identity(docs, id_col, text_col)
        common_words = spark.sparkContext.broadcast(
            _sample_common_words(docs, model, text_col, broadcast_words)
        )
        rare_words = _join_common_words(
            text_col,
            common_words,
            "array<struct<pos:int,word:string>>",
            _extract_rare_words,
        )
        rare_words_df = docs.select(join_key.alias(key_col), rare_words.alias("rare"))
        rare_words_df = stage(rare_words_df.select(key_col, F.inline("rare")))
        rare_tokens_df = skew_join(
            rare_words_df, stage(build_word_table(rare_words_df, model)), "word"
        ).select(key_col, "pos", "ids")

        packed_codes = _join_common_words(text_col, common_words, "binary", _pack_codes)
        packed_df = docs.withColumns({key_col: join_key, codes_col: packed_codes}).drop(
            text_col
        )
        rare_tokens_agg = F.collect_set(F.struct("pos", "ids")).alias(rare_tokens_col)
        if may_be_skewed:
            rare_by_doc_df = stage_in_outer_scope(
                stage(rare_tokens_df).groupBy(key_col).agg(rare_tokens_agg)
            )
            joined_df = skew_join(packed_df, rare_by_doc_df, key_col, "left")
        else:
            # Without skew, one shuffle serves both the aggregation and the join. Repartition
            # first, since partial aggregation by document barely reduces rows ordered by word.
            rare_by_doc_df = (
                stage_in_outer_scope(rare_tokens_df)
                .repartition(key_col)
                .groupBy(key_col)
                .agg(rare_tokens_agg)
            )
            joined_df = packed_df.join(rare_by_doc_df, key_col, "left")

    pieces = model.pieces() if round_trip else None
    release_unused_memory()

    def assemble_chunk(packed_codes: pa.Array, rare_tokens: pa.ListArray) -> pa.Array:
        ids = _assemble_token_ids(packed_codes, rare_tokens, common_words.value)
        return to_struct_array(
            ids=ids,
            **({"decoded": _decode_token_ids(ids, pieces)} if round_trip else {}),
        )

    result_type = f"struct<ids: array<int>{', decoded: string' if round_trip else ''}>"
    result = map_chunks(
        [F.col(codes_col), F.col(rare_tokens_col)],
        result_type,
        lambda: assemble_chunk,
        _PACKED_CHUNK_BYTES,
    )
    return expand_struct(joined_df, result).drop(key_col, codes_col, rare_tokens_col)


def decode(
    encoded_df: DataFrame,
    model: ByteLevelBpe,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace the token ids with their decoded text, using a lookup table and no shuffle.

    Special tokens are included in the text, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. A null or empty list decodes to an empty string. All rows are preserved.
    """
    pieces = model.pieces()

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, pieces)

    return encoded_df.withColumn(text_col, decode_udf(named(ids_col))).drop(ids_col)
