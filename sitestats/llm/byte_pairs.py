"""Shared parts of byte-pair encoding: the split pattern and batch plumbing."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex

#: Splits text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

splitter = regex.compile(SPLIT_PATTERN)

#: Longest piece, and most pieces, whose result a worker remembers.
REMEMBERED_LENGTH = 64
REMEMBERED_PIECES = 500_000


class Remembered(dict):
    """Results by piece, computed on first use and held in bounded memory."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, piece: str):
        value = self.compute(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = value
        return value


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(batches: Iterator[pa.RecordBatch], column: str, compute: Callable[[str], dict],
              schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Replace the text column of every batch by the fields ``compute`` derives from it.

    ``schema`` lists the new fields; other columns stay.  A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(column)
        rows = [compute(text.as_py() or "") for text in texts]
        kept = [name for name in batch.schema.names if name != column]
        arrays = [batch.column(name) for name in kept]
        arrays += [pa.array([row[field.name] for row in rows], field.type) for field in schema]
        yield pa.RecordBatch.from_arrays(arrays, names=kept + schema.names)
