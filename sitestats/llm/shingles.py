"""Hashed word shingles of many texts at once.

Works on the raw bytes of an Arrow text column.  Words are runs of bytes other
than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

_random = np.random.default_rng(20240229)
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last index, bytes and text ends of consecutive blocks of a text column."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def letter_codes(data: np.ndarray) -> np.ndarray:
    """A random number for each byte; A-Z count as a-z."""
    return _LETTER[data]


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and length of every word in a block, and the words before each text's start and end."""
    inside = np.flatnonzero(_IS_WORD[data])
    if not len(inside):
        return np.zeros(0, np.uint64), inside, inside, np.zeros(len(ends), np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = np.diff(inside) > 1
    borders = np.searchsorted(inside, ends[1:-1])
    new[borders[borders < len(inside)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(inside))
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    words = mix(np.add.reduceat(letter_codes(data[inside]) * powers[place], starts))
    return words, inside[starts], lengths, np.searchsorted(inside[starts], ends)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of consecutive texts, with the offsets of each text's set.

    Yields the first text's index, the offsets and all sets joined.  A text
    with fewer words than ``width`` has its whole word sequence as one shingle.
    """
    for first, last, data, ends in text_blocks(texts):
        words, _, _, counts = word_spans(data, ends)
        rolled = np.zeros(len(words), np.uint64)
        for shift in range(min(width, len(words))):
            rolled[:len(words) - shift] = rolled[:len(words) - shift] * _STEP + words[shift:]
        rolled = mix(rolled)
        sets = []
        for begin, end in zip(counts[:-1], counts[1:]):
            if end - begin >= width:
                found = np.sort(rolled[begin:end - width + 1])
                fresh = np.ones(len(found), bool)
                fresh[1:] = found[1:] != found[:-1]
                sets.append(found[fresh])
            elif end > begin:
                short = np.zeros(1, np.uint64) + np.uint64(end - begin)
                for word in words[begin:end]:
                    short = short * _STEP + word
                sets.append(mix(short))
            else:
                sets.append(words[:0])
        yield first, np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
