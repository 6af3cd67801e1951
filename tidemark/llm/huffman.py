"""Canonical length-limited Huffman codes over numpy arrays.

A code is given by its code lengths alone. Encoded streams carry the bit
position of every `STRIDE`-th symbol, so that a decoder can read all the parts
between these checkpoints side by side.
"""

from __future__ import annotations

import numpy as np

STRIDE = 512
MAX_LENGTH = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """The shortest code with no length above `limit`, by package-merge.

    Returns one length per symbol, 0 for symbols that never occur.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes longer than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single, packages, levels = counts[used].astype(np.float64), np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([single, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(single))
        packages = merged[order][: len(order) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(used) - 2
    for singles in reversed(levels):
        chosen = int(singles[:taken].sum())
        lengths[used[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    code = previous = 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for symbol in order[lengths[order] > 0].tolist():
        code <<= int(lengths[symbol]) - previous
        previous = int(lengths[symbol])
        codes[symbol] = code
        code += 1
    return codes


def encode(symbols: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of the symbols as big-endian 32-bit words, and the checkpoints."""
    size = lengths[symbols].astype(np.int64)
    after = np.cumsum(size)
    start = after - size
    words = np.zeros((int(after[-1]) >> 5) + 2 if len(after) else 2, np.uint64)
    if len(after):
        place, room = start >> 5, (64 - size - (start & 31)).astype(np.uint64)
        bits = codes[symbols] << room
        first = np.flatnonzero(np.diff(place, prepend=-1))
        # Codes never overlap, so adding them sets their bits.
        words[place[first]] += np.add.reduceat(bits >> np.uint64(32), first)
        words[place[first] + 1] += np.add.reduceat(bits & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), start[::STRIDE]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The symbol and the length of the code that any next bits begin with."""
    longest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (longest - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << longest, np.int64), np.ones(1 << longest, np.int64)
    filled = int(repeats.sum())
    symbols[:filled] = np.repeat(order, repeats)
    sizes[:filled] = np.repeat(lengths[order].astype(np.int64), repeats)
    return symbols, sizes, longest


def decode(data: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The first `count` symbols of a stream."""
    symbols, sizes, longest = table
    words = np.frombuffer(data, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    position = checkpoints.astype(np.int64)
    found = np.zeros((STRIDE, len(position)), np.int64)
    for i in range(min(STRIDE, count)):
        if i == count - (len(position) - 1) * STRIDE:  # the last part may be shorter
            position = position[:-1]
        shift = (64 - longest - (position & 31)).astype(np.uint64)
        bits = ((pairs[position >> 5] >> shift) & np.uint64((1 << longest) - 1)).astype(np.int64)
        found[i, : len(position)] = symbols[bits]
        position = position + sizes[bits]
    return found.T.reshape(-1)[:count]
