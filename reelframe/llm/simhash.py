"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Only fingerprints are shuffled to find the groups. Identical fingerprints are first deduplicated by
a partial aggregate, so a group of exact duplicates costs no more than one document.
"""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.batches import map_text_chunks
from reelframe.llm.columns import named, unique_column_name
from reelframe.llm.covering import find_hamming_edges
from reelframe.plans.components import connected_components
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import stage

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
HASH_SEED = 42

# Largest batch whose per-bit counts cannot overflow a uint16.
_VOTE_BATCH_SIZE = 2**16 - 1


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _VOTE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash fingerprint as a bigint.

    A bit is set if it is set in over half of the XXH64 hashes of the shingles, duplicates included.
    ASCII letters are lowercased, and a shingle is ``shingle_words`` consecutive words joined by
    spaces. A shorter text is a single shingle. A text that is null or has no words has fingerprint
    zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        digests = (
            _simhash(raw, shingle_words) for raw in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(digests), ">i8").astype(np.int64))

    return map_text_chunks(text, "bigint", lambda: fingerprint_batch)


def _find_component_min_ids(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to ``first``, the lowest ``member`` in its connected component."""
    fingerprints_df = stage(
        members.groupBy("fingerprint").agg(F.min("member").alias("own_first"))
    )
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, max_distance)
    )
    linked_df = stage(
        fingerprints_df.join(components_df.toDF("fingerprint", "leader"), "fingerprint")
    )
    min_ids_df = linked_df.groupBy("leader").agg(F.min("own_first").alias("first"))
    resolved_df = skew_join(linked_df, min_ids_df, "leader").select(
        "fingerprint", "first"
    )
    return fingerprints_df.join(resolved_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(first, own_first) AS first"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the lowest id in the connected component. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. A row with a null
    id still connects other rows; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprint_col = fingerprint(named(text_col), shingle_words).alias("fingerprint")
    members = stage(docs.select(named(id_col).alias("member"), fingerprint_col))
    grouped_df = skew_join(
        members, _find_component_min_ids(members, max_distance), "fingerprint"
    )
    return grouped_df.select("member", "fingerprint", "first").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group, as defined by ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with nulls last. A row hash breaks ties, and identical rows
    are deduplicated. The documents are read twice and shuffled once.
    """
    row_string = F.struct(*map(named, docs.columns)).cast("string")
    row_key = F.struct(
        named(id_col).isNull().alias("anonymous"),
        named(id_col).alias("id"),
        F.xxhash64(row_string).alias("content"),
    )
    fingerprint_col = fingerprint(named(text_col), shingle_words).alias("fingerprint")
    members = stage(docs.select(row_key.alias("member"), fingerprint_col))
    key_col = unique_column_name(docs, "identity")
    retained_keys = (
        _find_component_min_ids(members, max_distance)
        .select(F.col("first").alias(key_col))
        .distinct()
    )
    # Cast to the exact join key type so that the join reuses the partitioning from dropDuplicates.
    deduplicated_df = docs.withColumn(
        key_col, row_key.cast(retained_keys.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduplicated_df.join(retained_keys, key_col, "semi").drop(key_col)
