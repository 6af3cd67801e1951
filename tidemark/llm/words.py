"""Words of many texts at once, found and hashed as numpy arrays over the
UTF-8 bytes of an Arrow column.

A word is a maximal run of bytes that an alphabet does not call separators.
Hashes depend on the bytes alone, so they agree between tasks and reruns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of at most this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2 << 20
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """`start` and `end` are byte positions, `hashes` one number per word, and
    words `first[i]` up to `first[i + 1]` belong to text i."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def alphabet(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """A number for each byte value, 0 for separators. `fold_case` gives A-Z
    the numbers of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words parted by white space, as they are and with A-Z lower-cased.
SPACED = alphabet(b" \t\n\v\f\r")
SPACED_LOWER = alphabet(b" \t\n\v\f\r", fold_case=True)
#: Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
ALPHANUMERIC_LOWER = alphabet(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


def text_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of rows: first row, row after the last,
    the bytes of their texts, and the positions where texts begin and end.
    Null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        after = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        after = min(max(after, row + 1), len(column))
        yield row, after, data[offsets[row] : offsets[after]], offsets[row : after + 1] - offsets[row]
        row = after


def _edges(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the first and the last byte of every word."""
    inside = (table != 0)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edges = offsets[:-1][filled]
    begins[edges] = inside[edges]
    edges = offsets[1:][filled] - 1
    ends[edges] = inside[edges]
    return begins, ends


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


def count_words(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """The number of words of each text."""
    counts = [np.empty(0, np.int64)]
    for _, _, data, offsets in text_groups(column):
        counts.append(sums_between(_edges(data, offsets, table)[0], offsets))
    return np.concatenate(counts)


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """All words of the texts that begin and end at `offsets` in `data`."""
    begins, ends = _edges(data, offsets, table)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, hash_spans(data, start, end, table), np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from running sums over blocks of bytes."""
    hashes = np.empty(len(start), np.uint64)
    word = 0
    while word < len(start):
        origin = start[word]
        after = max(int(np.searchsorted(end, origin + _BLOCK, "right")), word + 1)
        size = int(end[after - 1] - origin)
        power, inverse = _power("power", _BASE, size), _power("inverse", _INVERSE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[origin : origin + size]] * power[:size], out=sums[1:])
        a, b = start[word:after] - origin, end[word:after] - origin
        hashes[word:after] = (sums[b] - sums[a]) * inverse[a]
        word = after
    return mix(hashes)


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers.get(name, ())) < size:
        powers = np.full(max(size, _BLOCK), base, np.uint64)
        powers[0] = 1
        _powers[name] = np.cumprod(powers, dtype=np.uint64)
    return _powers[name]


def window_hashes(words: Words, length: int, factor: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every window of `length` consecutive
    words of one text. Another `factor` gives independent hashes."""
    total = len(words.hashes) - length + 1
    if total <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = words.hashes[:total].copy()
    for i in range(1, length):
        sums *= np.uint64(factor)
        sums += words.hashes[i : i + total]
    whole = np.ones(total, bool)
    for i in range(1, length):  # windows that would run into the next text
        edges = words.first[1:-1] - i
        whole[edges[(edges >= 0) & (edges < total)]] = False
    at = np.flatnonzero(whole)
    return at, mix(sums[at])
