"""Counting quotient filters: compact, lossless counters of n-grams of word ids.

Ids are packed into one or more numbers.  An invertible permutation spreads the first number
evenly over its range, so its upper bits, the quotient, say where an n-gram is kept, and
nothing but the other bits, the remainder, has to be.  A filter holds its n-grams in
ascending order: a bit string with a one for each n-gram and a zero after each quotient, then
remainders and counters.  Filters of any number of shards are merged by sorting.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Odd factors of the permutation; any odd numbers keep it invertible.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
SMALL = 255
FILTER = ("entries long, width int, runs binary, remainders binary, further array<binary>, counters binary, large array<long>")


class Shape(NamedTuple):
    """How n-grams of `n` ids below `2 ** bits` are packed."""

    n: int
    bits: int

    def sizes(self) -> list[int]:
        """Ids in each number."""
        fit = 64 // self.bits
        return [min(fit, self.n - i) for i in range(0, self.n, fit)]

    def widths(self) -> list[int]:
        return [k * self.bits for k in self.sizes()]


def _permuted(x: np.ndarray, width: int) -> np.ndarray:
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    for factor in FACTORS:
        x = x * np.uint64(factor) & mask
        x = x ^ x >> half
    return x


def _restored(x: np.ndarray, width: int) -> np.ndarray:
    mask, half = np.uint64((1 << width) - 1), np.uint64((width + 1) // 2)
    for factor in reversed(FACTORS):
        x = x ^ x >> half
        x = x * np.uint64(pow(factor, -1, 1 << width)) & mask
    return x


def _spread(further: list[np.ndarray], width: int) -> np.ndarray | np.uint64:
    found = np.uint64(0)
    for x in further:
        found = _permuted(x + np.uint64(1) ^ found, 64)
    return found >> np.uint64(64 - width) if further else found


def pack(ids: list[np.ndarray], shape: Shape) -> list[np.ndarray]:
    """N-grams, given as one array for each place, as permuted numbers."""
    numbers, at = [], 0
    for size in shape.sizes():
        x = np.zeros(len(ids[0]), np.uint64)
        for place in ids[at:at + size]:
            x = x << np.uint64(shape.bits) | place.astype(np.uint64)
        numbers.append(x)
        at += size
    width = shape.widths()[0]
    return [_permuted(numbers[0] ^ _spread(numbers[1:], width), width), *numbers[1:]]


def unpack(numbers: list[np.ndarray], shape: Shape) -> np.ndarray:
    """The ids of permuted numbers, one row for each n-gram."""
    width, mask = shape.widths()[0], np.uint64((1 << shape.bits) - 1)
    plain = [_restored(numbers[0], width) ^ _spread(numbers[1:], width), *numbers[1:]]
    columns = [x >> np.uint64(shape.bits * (size - 1 - i)) & mask for x, size in zip(plain, shape.sizes()) for i in range(size)]
    return np.stack(columns, axis=1).astype(np.int64)


def counted(numbers: list[np.ndarray], times: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct n-grams in ascending order, and how often each comes up."""
    if not len(numbers[0]):
        return numbers, np.zeros(0, np.int64)
    order = np.lexsort(numbers[::-1])
    numbers = [x[order] for x in numbers]
    first = np.ones(len(order), bool)
    first[1:] = np.any([x[1:] != x[:-1] for x in numbers], axis=0)
    starts = np.flatnonzero(first)
    n = np.diff(starts, append=len(order)) if times is None else np.add.reduceat(times[order], starts)
    return [x[starts] for x in numbers], n


def merged(filters: list[tuple[list[np.ndarray], np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    if len(filters) == 1:
        return filters[0]
    return counted([np.concatenate(x) for x in zip(*(numbers for numbers, _ in filters))], np.concatenate([n for _, n in filters]))


def _cut(x: np.ndarray, size: int) -> bytes:
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _joined(data: bytes, size: int) -> np.ndarray:
    full = np.zeros((len(data) // size, 8), np.uint8)
    full[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return full.reshape(-1).view("<u8")


def encode(numbers: list[np.ndarray], n: np.ndarray, shape: Shape, part: int, part_bits: int) -> dict:
    """A filter of n-grams whose first number starts with the `part_bits` bits of `part`."""
    width = shape.widths()[0]
    size = max((width - part_bits) // 8, 1)
    while size > 1 and 1 << (width - part_bits - 8 * size + 8) <= 4 * len(n):
        size -= 1
    quotient_bits = max(width - 8 * size, part_bits)
    below = np.uint64(width - quotient_bits)
    quotient = (numbers[0] >> below).astype(np.int64) - (part << (quotient_bits - part_bits))
    runs = np.zeros(len(n) + (1 << (quotient_bits - part_bits)), np.uint8)
    runs[quotient + np.arange(len(n))] = 1
    return {"entries": len(n), "width": int(below), "runs": np.packbits(runs).tobytes(),
            "remainders": _cut(numbers[0] & np.uint64((1 << int(below)) - 1), size),
            "further": [_cut(x, -(-w // 8)) for x, w in zip(numbers[1:], shape.widths()[1:])],
            "counters": np.minimum(n, SMALL).astype(np.uint8).tobytes(), "large": n[n >= SMALL].tolist()}


def decode(row: dict, shape: Shape, part: int, part_bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    width, below, entries = shape.widths()[0], row["width"], row["entries"]
    quotient = np.flatnonzero(np.unpackbits(np.frombuffer(row["runs"], np.uint8))) - np.arange(entries)
    quotient += part << (width - below - part_bits)
    first = quotient.astype(np.uint64) << np.uint64(below) | _joined(row["remainders"], len(row["remainders"]) // entries)
    n = np.frombuffer(row["counters"], np.uint8).astype(np.int64)
    n[n == SMALL] = row["large"]
    return [first, *(_joined(x, -(-w // 8)) for x, w in zip(row["further"], shape.widths()[1:]))], n
