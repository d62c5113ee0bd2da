"""Texts of a batch as flat numpy arrays, so that per-character work is vectorised."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np

#: Characters (or bytes) handled at a time; a longer text makes a slice of its own.
SLICE_CHARS = 1_000_000


def slices(texts: Sequence[str | bytes | None], size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` holding about ``size`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if held and held + length > size:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the offset where each text begins (and the last ends)."""
    texts = [t or "" for t in texts]
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, offsets([len(t) for t in texts])


def offsets(lengths: Sequence[int]) -> np.ndarray:
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


@cache
def lower_letters() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_CHARS + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def span_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit hashes of the parts of ``codes`` from each ``first`` to before each ``last``."""
    powers, inverse = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:], dtype=np.uint64)
    return lambda first, last: mix((sums[last] - sums[first]) * inverse[first])


_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and the offset of each text's first word.

    Words are runs of anything but the six ASCII white-space characters;
    A-Z count as a-z. Null texts have no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    flat = _LOWER_BYTES[np.frombuffer(b" ".join([*raw, b""]), np.uint8)]
    ends = offsets([len(r) + 1 for r in raw])
    space = _IS_SPACE[flat]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    first, last = edge[0::2], edge[1::2]
    powers, inverse = _power_tables(len(flat) + 1)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:], dtype=np.uint64)
    hashes = mix((sums[last] - sums[first]) * inverse[first])
    return hashes, np.searchsorted(first, ends)
