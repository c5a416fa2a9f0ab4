"""Words, lines and shingles of many texts at once, as numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the UTF-8
bytes of an Arrow text column, so a batch costs a few array passes whatever
its number of words. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once. A task needs some thirty times as much memory, and its worker keeps part of it. A longer text is taken alone.
CHUNK_BYTES = 1 << 19
#: The same where what is found in a chunk is added up, so that larger chunks give fewer rows.
SUMMED_CHUNK_BYTES = 4 << 20

#: Byte values of white space.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Byte values of ASCII signs other than letters and digits.
_ASCII_SIGNS = np.ones(256, bool)
_ASCII_SIGNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


@cache
def _signs() -> np.ndarray:
    """Whether each code point is punctuation, a symbol, a space or a control or format character."""
    return np.array([(kind := category(chr(c)))[0] in "PSZ" or kind in ("Cc", "Cf") for c in range(0x110000)])


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.bounds)

    def folded(self) -> Texts:
        """The same texts with every letter in lower case, character by character."""
        buffers = pa.py_buffer(np.ascontiguousarray(self.bounds)), pa.py_buffer(np.ascontiguousarray(self.data))
        return _texts(pc.utf8_lower(pa.LargeStringArray.from_buffers(len(self), *buffers)))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span that depends on its content alone."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data)), out=sums[1:])
        shift = _power_table(_BASE_INVERSE, len(self.data) + 1)[starts]
        return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))

    def words(self, between: np.ndarray = SPACE) -> Words:
        """Every word of every text, in order; between marks the byte values that separate words."""
        return self._runs(~between[self.data])

    def plain_words(self) -> Words:
        """Every run of letters and digits of every text, whatever the script; all other signs separate words."""
        inside = ~_ASCII_SIGNS[self.data]
        leads = np.flatnonzero(self.data >= 0xC0)
        if len(leads):
            sizes = 2 + (self.data[leads] >= 0xE0) + (self.data[leads] >= 0xF0)
            points = self.data[leads].astype(np.int64) & (0x7F >> sizes)
            for k in range(1, 4):
                more = sizes > k
                points[more] = points[more] << 6 | self.data[leads[more] + k] & 0x3F
            signs = _signs()[points]
            for k in range(4):
                inside[leads[signs & (sizes > k)] + k] = False
        return self._runs(inside)

    def _runs(self, inside: np.ndarray) -> Words:
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        first[cuts] |= inside[cuts]
        last[cuts - 1] |= inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(starts, ends, np.searchsorted(starts, self.bounds))


    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


@dataclass
class Words:
    """Byte spans of words; text i has the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _texts(column: pa.LargeStringArray) -> Texts:
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return Texts(np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Cuts an Arrow text column into runs of whole texts of at most size bytes; a longer text stands alone."""
    texts = _texts(column.cast(pa.large_string()).fill_null(""))
    data, bounds, first = texts.data, texts.bounds, 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = bounds[first : last + 1]
        yield slice(first, last), Texts(data[part[0] : part[-1]], part - part[0])
        first = last


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of size words within a text, and each text's bounds among them.

    A text with fewer words, but at least one, gives its whole word sequence
    as its only shingle; a text without words gives none.
    """
    counts = np.diff(bounds)
    owners = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(len(hashes), np.uint64)
    left = bounds[1:][owners] - np.arange(len(hashes))
    for k in range(size):
        here = hashes[k:]
        # Words past the end of a short text take no part in its only shingle.
        rolled[: len(here)] += np.where(left[: len(here)] > k, mix(here + np.uint64(k + 1)), 0).astype(np.uint64)
    whole = (left >= size) | ((counts[owners] < size) & (left == counts[owners]))
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(rolled[whole] + np.uint64(size)), np.concatenate([[0], np.cumsum(sizes)])


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as a sorted array of hashes."""
    words = texts.words()
    shingles, bounds = shingle_hashes(texts.span_hashes(words.starts, words.ends), words.bounds, size)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
