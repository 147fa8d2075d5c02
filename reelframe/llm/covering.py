"""Hamming-distance similarity join on 64-bit fingerprints, using covering-code anchor points.

Based on Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman, "Anchor-points algorithms for
Hamming and edit distances using MapReduce" (ICDT 2014). Every bit string is a *resident* of its
*home* anchor, the one within the covering radius of it. It is also replicated as a *visitor* to
each anchor within that radius plus the threshold, which by the triangle inequality includes the
home of every match. Comparing each anchor's residents with its visitors therefore finds all pairs.

A code over all 64 bits would need thousands of replicas per fingerprint. However, two fingerprints
within 4 bits are within 2 in the low half or within 1 in the high half, so each half is covered
separately by the perfect Hamming code of length 31. That gives 2^26 anchors per half and about 172
replicas, half of which can be skipped because each pair would be found at both home anchors.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.batches import find_run_starts, slice_by_budget, rebatch_by_group
from reelframe.plans.joins import skew_join
from reelframe.plans.staging import stage
from reelframe.sources.tables import create_small_dataframe

PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1

# Keeps the broadcast table of bit flips under 73,000 rows.
MAX_DISTANCE = 7

# An anchor with more residents or visitors than this is split into tiles of roughly this many rows
# per side.
TILE_SIZE = 1024

# Expected number of sampled rows per full tile side, used when planning the tile grid.
_SAMPLES_PER_TILE_SIDE = 16
_COMPARISON_BATCH_SIZE = 1 << 20


def split_distance_thresholds(max_distance: int) -> list[int]:
    """Return per-half thresholds such that any pair within ``max_distance`` meets at least one."""
    return [
        distance // 2 for distance in (max_distance, max_distance - 1) if distance >= 0
    ]


def enumerate_bit_flips(radius: int) -> Iterator[tuple[int, int]]:
    """Yield ``(syndrome, mask)`` for every way to flip at most ``radius`` bits.

    Applying the mask to a word with that syndrome produces a codeword.
    """
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            yield reduce(operator.xor, (bit + 1 for bit in bits), 0), sum(
                1 << bit for bit in bits
            )


def _syndrome_sql(word_col: str) -> str:
    """Build SQL for the syndrome of ``word_col``: the XOR of its set bits' 1-based positions."""
    parity_checks = []
    for parity_bit in range(PARITY_BITS):
        parity_mask = sum(
            1 << bit for bit in range(CODE_BITS) if (bit + 1) >> parity_bit & 1
        )
        parity_checks.append(
            f"shiftleft(bit_count({word_col} & {parity_mask}L) & 1, {parity_bit})"
        )
    return " | ".join(parity_checks)


def _find_anchors_within_radius(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    """For each half of a ``fingerprint``, return its ``home`` and every ``anchor`` in radius."""
    bit_flips_df = create_small_dataframe(
        fingerprints.sparkSession,
        [
            (half, *flip)
            for half, radius in enumerate(radii)
            for flip in enumerate_bit_flips(radius)
        ],
        "half int, syndrome int, flips bigint",
    )
    mask = (1 << CODE_BITS) - 1
    halves_df = fingerprints.selectExpr(
        "fingerprint",
        f"posexplode(array(fingerprint & {mask}, shiftright(fingerprint, 32) & {mask}))"
        " AS (half, word)",
    ).selectExpr("*", f"{_syndrome_sql('word')} AS syndrome")
    return halves_df.join(F.broadcast(bit_flips_df), ["half", "syndrome"]).selectExpr(
        "fingerprint",
        "(word ^ flips) * 2 + half AS anchor",
        "(word ^ shiftright(shiftleft(1L, syndrome), 1)) * 2 + half AS home",
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to its home anchors as a resident and to nearby ones as a visitor.

    Returns ``anchor``, ``fingerprint`` and ``resident``. Home anchors also get a visitor row.
    """
    thresholds = split_distance_thresholds(max_distance)
    residents_df = _find_anchors_within_radius(
        fingerprints, [COVERING_RADIUS] * len(thresholds)
    )
    visitors_df = _find_anchors_within_radius(
        fingerprints, [COVERING_RADIUS + threshold for threshold in thresholds]
    )
    return residents_df.selectExpr(
        "anchor", "fingerprint", "true AS resident"
    ).unionByName(
        visitors_df.filter("anchor >= home").selectExpr(
            "anchor", "fingerprint", "false AS resident"
        )
    )


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Add a ``tile`` to the output of ``assign_anchors`` to split up skewed anchors.

    Each resident-visitor pair of an anchor lands in exactly one tile. Sampling only determines the
    number of tiles per anchor; every fingerprint is still assigned and compared.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TILE_SIDE / tile_side)
    grid_dims = (
        F.expr(
            f"greatest(1, int(ceil(count_if({predicate}) / {sample_fraction * tile_side}))) AS {name}"
        )
        for name, predicate in (("height", "resident"), ("width", "NOT resident"))
    )
    grids_df = (
        assign_anchors(fingerprints.sample(sample_fraction, 0), max_distance)
        .groupBy("anchor")
        .agg(*grid_dims)
    )
    hot_anchors_df = stage(grids_df.filter("height * width > 1"))
    assigned_df = skew_join(
        assign_anchors(fingerprints, max_distance), hot_anchors_df, "anchor", "left"
    )
    replicated_df = assigned_df.fillna(1, ["height", "width"]).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(resident, height, width)) AS own",
        "explode(sequence(0, if(resident, width, height) - 1)) AS other",
    )
    tile_expr = "if(resident, own * width + other, other * width + own) AS tile"
    return replicated_df.selectExpr("anchor", tile_expr, "resident", "fingerprint")


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``a``-``b`` pair in place, pointing every node at the smallest node in its set."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(
    tiles: pa.RecordBatch, tile_starts: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints within each tile and return edges linking them to their component root.

    The batch must contain complete tiles, each sorted with residents first.
    """
    is_resident = tiles["resident"].to_numpy(zero_copy_only=False)
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    tile_sizes = np.diff(tile_starts, append=len(tiles))
    first_resident = np.repeat(tile_starts, tile_sizes)
    candidate_counts = (
        np.repeat(np.add.reduceat(is_resident, tile_starts, dtype=np.int64), tile_sizes)
        * ~is_resident
    )

    values, nodes = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(values))
    for chunk in slice_by_budget(candidate_counts, _COMPARISON_BATCH_SIZE):
        counts = candidate_counts[chunk]
        visitor_rows = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        offsets = first_resident[chunk] - (np.cumsum(counts) - counts)
        resident_rows = np.arange(len(visitor_rows)) + np.repeat(offsets, counts)
        is_match = (
            np.bitwise_count(fingerprints[visitor_rows] ^ fingerprints[resident_rows])
            <= max_distance
        )
        _union_sets(
            roots, nodes[visitor_rows[is_match]], nodes[resident_rows[is_match]]
        )
    is_non_root = values[roots] != values
    return pa.record_batch({"a": values[roots][is_non_root], "b": values[is_non_root]})


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return ``a``-``b`` edges with the same connected components as all pairs in ``max_distance``.

    ``fingerprints`` must hold distinct bigint values in ``fingerprint`` and should be staged. Each
    task emits a spanning forest of its matches, so a dense cluster never expands into all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, got {max_distance}"
        )

    def find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(batch["anchor"].to_numpy(), batch["tile"].to_numpy())

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, tile_starts in rebatch_by_group(batches, find_tile_starts):
            yield _find_spanning_edges(tiles, tile_starts, max_distance)

    tiled_df = _assign_tiles(
        fingerprints.select("fingerprint"), max_distance, tile_side
    )
    sorted_df = tiled_df.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile", F.desc("resident")
    )
    return sorted_df.mapInArrow(compare_tiles, "a bigint, b bigint").distinct()
