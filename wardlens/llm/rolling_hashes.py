"""Hashes of words, shingles and byte strings of many texts at once."""

from __future__ import annotations

import numpy as np

#: A random odd number, and a random number for each byte value.
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))

#: Powers are kept for one block of places; those of other blocks follow by one more factor.
BLOCK = 1 << 16


def first_powers(factor: np.uint64) -> np.ndarray:
    steps = np.full(BLOCK, factor)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS, UNPOWERS = first_powers(BASE), first_powers(UNBASE)


def block_factors(base: np.uint64, count: int) -> np.ndarray:
    """The powers of ``base`` at the start of each of ``count`` blocks."""
    steps = np.full(max(count, 1), np.uint64(pow(int(base), BLOCK, 2**64)))
    steps[0] = 1
    return np.multiply.accumulate(steps)


def unpowers(places: np.ndarray) -> np.ndarray:
    """What turns a difference of running sums into a hash that doesn't depend on where it starts."""
    blocks = places // BLOCK
    return UNPOWERS[places % BLOCK] * block_factors(UNBASE, int(blocks.max(initial=0)) + 1)[blocks]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``data`` follows; one longer than ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    for start, factor in zip(range(0, len(data), BLOCK), block_factors(BASE, len(data) // BLOCK + 1)):
        part = data[start : start + BLOCK]
        sums[start + 1 : start + 1 + len(part)] = BYTES[part] * POWERS[: len(part)] * factor
    return np.cumsum(sums, out=sums)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Capitals A-Z count as small letters, and words are parted by ASCII white
    space. A text with fewer words has its whole sequence as the only run, and
    a text without words has none.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    inside = ~SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = byte_sums(data)
    hashes = mixed((sums[ends] - sums[starts]) * unpowers(starts))
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * BASE + hashes[k : k + len(runs)]
    runs = mixed(runs)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(runs[first : last - words + 1]))
        else:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = mixed(np.array([whole]) * BASE + h)[0]
            sets.append(np.array([whole] if last > first else [], np.uint64))
    return sets
