"""Public tokenizer vocabularies, read on the driver and shipped to executors with the tasks."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that byte-level BPE rank files expect to be applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EncodeWords = Callable[[list[str]], list[list[int]]]


def vocabulary_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / file_name


def _load_sentencepiece(content: bytes) -> tuple[EncodeWords, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    token_ids = list(range(model.get_piece_size()))
    fallback_mask = np.logical_or(model.is_byte(token_ids), model.is_unknown(token_ids))
    return lambda words: model.encode(words, num_threads=1), fallback_mask


def _load_tiktoken(content: bytes) -> tuple[EncodeWords, np.ndarray]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fallback_mask = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        fallback_mask[rank] = token.decode(errors="ignore").encode() != token
    return (
        lambda words: [model.encode_ordinary(" " + word) for word in words],
        fallback_mask,
    )


_LOADERS_BY_SUFFIX = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}


@dataclass(frozen=True)
class Vocabulary:
    """The content of a SentencePiece ``.model`` or a byte-level ``.tiktoken`` rank file."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        path = Path(path)
        if path.suffix not in _LOADERS_BY_SUFFIX:
            raise ValueError(
                f"expected a file ending in {' or '.join(_LOADERS_BY_SUFFIX)}, got {path.name}"
            )
        return cls(path.name, path.read_bytes())

    def open(self) -> tuple[EncodeWords, np.ndarray]:
        """Return a word encoder and a mask, indexed by token id, of byte-fallback or unknown tokens."""
        return _LOADERS_BY_SUFFIX[Path(self.file_name).suffix](self.content)
