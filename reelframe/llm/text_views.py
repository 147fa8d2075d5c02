"""Flattened numpy views of the characters or words in a chunk of texts.

Properties are computed once per distinct character or word in the chunk and then looked up.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class FlattenedChars:
    """Concatenated code ``points`` of all texts, with each one's text index in ``owners``."""

    def __init__(self, texts: pa.Array):
        self.points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(texts).to_numpy()
        self.owners = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)

    def map(self, func: Callable[[str], int]) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        is_present = np.zeros(int(self.points.max(initial=0)) + 1, bool)
        is_present[self.points] = True
        lookup_table = np.zeros(len(is_present), np.uint32)
        lookup_table[is_present] = [
            func(chr(code_point)) for code_point in np.flatnonzero(is_present)
        ]
        return lookup_table[self.points]


class FlattenedWords:
    """Concatenated, dictionary-encoded words of all texts.

    ``codes`` are indices into ``distinct``, and ``owners`` holds each word's text index.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        flat_words = word_lists.flatten()
        is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.filter(is_nonempty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def total(self, values_by_code: pa.Array) -> np.ndarray:
        """Sum word values per text, given one number or flag for each distinct word."""
        values = values_by_code.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask over all words."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def since_last_use(self) -> np.ndarray:
        """Return each word's distance in words to its previous occurrence in its text, or 0 if none."""
        order = (
            np.sort(self.codes.astype(np.int64) << 32 | np.arange(len(self.codes)))
            & 0xFFFFFFFF
        )
        previous, current = order[:-1], order[1:]
        is_repeat = (self.codes[previous] == self.codes[current]) & (
            self.owners[previous] == self.owners[current]
        )
        distances = np.zeros(len(order), np.int64)
        distances[current[is_repeat]] = (current - previous)[is_repeat]
        return distances

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words in any n-gram of ``width`` words that repeats in its text.

        Uses prefix doubling: each n-gram gets a collision-free id from the ids of two shorter ones.
        An n-gram can repeat only if both parts do, so ordinary prose is pruned after the first step.
        """
        num_words = len(self.codes)
        starts = np.arange(num_words)
        keys = self.owners * num_words + self.codes
        current_width = 1
        while True:
            ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
            if current_width == width:
                break
            step = min(current_width, width - current_width)
            id_by_start = np.full(num_words + step, -1, np.int64)
            id_by_start[starts] = ngram_ids
            starts = starts[id_by_start[starts + step] >= 0]
            starts = starts[self.owners[starts] == self.owners[starts + step]]
            keys = id_by_start[starts] * num_words + id_by_start[starts + step]
            current_width += step
        coverage_deltas = np.zeros(num_words + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0
