"""Sparse bags of hashed features, and logistic regression over them."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelframe.llm.batches import to_struct_array, find_run_starts

BAG_SCHEMA = "struct<features: array<int>, shares: array<float>>"

NUM_EPOCHS = 3
_BATCH_ROWS = 32
_LEARNING_RATE = 0.5

# Steps run before the first epoch, since a small sample alone gives too few updates to converge.
_WARM_UP_STEPS = 400

# Prevents rare features from getting large weights.
_ADAGRAD_EPSILON = 1e-3

# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 32-bit sequence hash with one more value. Only the high bits are well mixed."""
    return ((hashes >> 15) ^ hashes ^ values) * _HASH_MULTIPLIER


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Bags:
    """CSR matrix of each row's distinct ``features`` and their relative frequencies, ``shares``."""

    offsets: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    @classmethod
    def count(
        cls,
        num_rows: int,
        hash_bits: int,
        occurrences: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> "Bags":
        """Build bags from (row indices, feature ids) pairs. The ids must fit in ``hash_bits``."""
        dtype = np.uint32 if (num_rows + 1) << hash_bits < 1 << 32 else np.uint64
        keys = np.concatenate(
            [
                rows.astype(dtype) << hash_bits | ids.astype(dtype)
                for rows, ids in occurrences
            ]
        )
        keys.sort()
        row_bounds = np.searchsorted(
            keys, np.arange(num_rows + 1, dtype=dtype) << hash_bits
        )
        run_starts = find_run_starts(keys)
        offsets = np.searchsorted(run_starts, row_bounds)
        frequencies = np.diff(run_starts, append=len(keys)) / np.repeat(
            np.diff(row_bounds), np.diff(offsets)
        )
        features = keys[run_starts] & dtype((1 << hash_bits) - 1)
        return cls(offsets.astype(np.int32), features.astype(np.int32), frequencies)

    @classmethod
    def from_arrow(cls, bags: pa.StructArray) -> "Bags":
        features, frequencies = bags.flatten()
        offsets = features.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            features.flatten().to_numpy(),
            frequencies.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        return to_struct_array(
            features=pa.ListArray.from_arrays(self.offsets, self.features),
            shares=pa.ListArray.from_arrays(
                self.offsets, self.shares.astype(np.float32)
            ),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with ``features``, within each row."""
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return one column of logits per model. The square root gives each row unit L2 norm."""
        values = np.sqrt(self.shares)
        return np.stack(
            [self.row_sums(coefs[self.features] * values) for coefs in weights], axis=1
        )


def _iter_mini_batches(sample_weights: np.ndarray) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    probabilities = sample_weights / sample_weights.sum()
    yield from rng.choice(
        len(probabilities), (_WARM_UP_STEPS, _BATCH_ROWS), p=probabilities
    )
    repeats = np.rint(sample_weights / sample_weights.min()).astype(int)
    row_indices = np.repeat(np.arange(len(repeats)), repeats)
    for _ in range(NUM_EPOCHS):
        yield from np.array_split(
            rng.permutation(row_indices), math.ceil(len(row_indices) / _BATCH_ROWS)
        )


def fit_logistic(
    bags: pa.StructArray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    hash_bits: int,
) -> np.ndarray:
    """Fit logistic regression with AdaGrad, returning one weight row per column of ``targets``.

    ``targets`` are probabilities, and ``sample_weights`` must be positive. Warm-up steps sample
    rows in proportion to their weight. Full shuffled epochs follow, each including the
    lowest-weight rows once and oversampling the others proportionally. The seed is fixed.
    """
    weights = np.zeros((targets.shape[1], 1 << hash_bits), np.float32)
    squared_grad_sums = np.full_like(weights, _ADAGRAD_EPSILON)
    for row_indices in _iter_mini_batches(sample_weights):
        batch = Bags.from_arrow(bags.take(row_indices))
        errors = sigmoid(batch.margins(weights)) - targets[row_indices]
        values = np.sqrt(batch.shares)
        for coefs, squared_grad_sum, error in zip(weights, squared_grad_sums, errors.T):
            gradient = np.bincount(
                batch.features, np.repeat(error, batch.sizes) * values, len(coefs)
            )
            squared_grad_sum += gradient * gradient
            coefs -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights
