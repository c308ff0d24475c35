"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, without a Python loop
over words.

A word is a run of letters and digits after lower-casing; every byte outside ASCII counts as a
letter.  Text is processed in slices of about ``SLICE_BYTES`` so that memory stays bounded
however large a batch is (a single longer text forms its own slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_PRIME = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_PRIME, -1, 1 << 64)
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if n <= SLICE_BYTES + 1:
            _powers[kind] = have
    return have[:n]


@dataclass
class Words:
    """The words of consecutive rows.  Row ``i`` of the slice has the words
    ``splits[i]:splits[i + 1]``; ``starts`` and ``ends`` are byte positions in the slice and
    ``row_bytes[i]`` is where row ``i`` begins.  ``beginnings`` holds, for each length asked for, the
    hash of the first bytes of every word (0 for a word that isn't longer)."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray
    row_bytes: np.ndarray
    beginnings: list[np.ndarray]

    @property
    def rows(self) -> int:
        return len(self.splits) - 1


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for slices of a text column; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_slices(column: pa.Array, beginnings: tuple[int, ...] = ()) -> Iterator[Words]:
    """Hashed words of a text column, slice by slice; ``beginnings`` asks for hashes of the first
    so many bytes of each word as well."""
    for row, data, offsets in text_slices(pc.utf8_lower(column)):
        word = np.zeros(len(data) + 1, dtype=bool)
        word[:-1] = _WORD_BYTE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        cut = offsets[:-1]  # a word never runs over the end of its row
        begins[cut] = word[cut]
        finishes = np.zeros(len(data) + 1, dtype=bool)
        finishes[1:] = word[:-1] & ~word[1:]
        inner = offsets[1:]
        inner = inner[inner > 0]
        finishes[inner] = word[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _PRIME, len(data)), out=sums[1:])
        down = _power("down", _INVERSE, len(data) + 1)[starts]
        hashes = mix((sums[ends] - sums[starts]) * down)
        stems = [np.where(ends - starts > size, mix((sums[np.minimum(starts + size, len(data))] - sums[starts]) * down
                                                    + np.uint64(size)), np.uint64(0)) for size in beginnings]
        yield Words(row, hashes, starts, ends, np.searchsorted(starts, offsets), offsets, stems)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (``len(hashes) - n + 1`` values)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_PRIME) + hashes[k:k + count]
    return mix(total)


def spans(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each of ``begins`` up to the matching one of ``ends`` (exclusive)."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power("up", _PRIME, len(hashes)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _power("down", _INVERSE, len(hashes) + 1)[begins])


def row_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word n-grams of every row and the row splits into them.  A row of one to ``n - 1`` words
    has one gram made of all of them; a row without words has none."""
    lengths = np.diff(words.splits)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    splits = np.concatenate([[0], np.cumsum(counts)])
    grams = np.empty(splits[-1], dtype=np.uint64)
    every = ngrams(words.hashes, n)
    full = np.repeat(lengths >= n, counts)
    position = np.arange(splits[-1]) - np.repeat(splits[:-1], counts) + np.repeat(words.splits[:-1], counts)
    grams[full] = every[position[full]]
    for row in np.flatnonzero((lengths > 0) & (lengths < n)):
        own = words.hashes[words.splits[row]:words.splits[row + 1]]
        grams[splits[row]] = ngrams(own, len(own))[0]
    return grams, splits
