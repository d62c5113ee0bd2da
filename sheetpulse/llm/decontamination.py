"""Finding benchmark passages in documents, small edits included.

By the q-gram lemma, a text region within e edits of a passage of n characters
shares at least n + 1 - q * (e + 1) of its q-grams, all on diagonals (position
in the text less position in the passage) at most e apart. Shared q-grams are
counted in overlapping bands of diagonals, and only bands that reach the bound
are aligned, within the band.

Short passages have too few q-grams for edits, and are found where they stand
unchanged between word borders.

Texts are compared in lower case with runs of white space as one space.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpulse.llm.text_arrays import code_points, mix, slices, span_hasher

Q = 10
#: Edits allowed per passage character.
ERROR_RATE = 0.06
#: Shorter passages are found without edits only, and not within words.
LEAST_CHARS = 40
#: Benchmark characters searched for in one pass; a larger benchmark takes more passes.
PASS_CHARS = 2_000_000
WINDOW = 64
MATCHES = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


@lru_cache(1)
def _folded() -> np.ndarray:
    """For each code point its lower-case form; white space becomes a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        low = c.lower()
        table[i] = 32 if c.isspace() else ord(low) if len(low) == 1 else i
    return table


@lru_cache(1)
def _joined() -> np.ndarray:
    """Which code points have no word border between them: letters and digits, but for scripts without spaces."""
    table = np.array([chr(i).isalnum() for i in range(0x110000)])
    for first, end in ((0x0E00, 0x1100), (0x2E80, 0xAC00), (0x20000, 0x40000)):
        table[first:end] = False
    return table


def fold(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters of all texts, a 0 after each; where each text begins; each character's place in its own text."""
    flat, begin = code_points([(t or "") + "\0" for t in texts])
    flat = _folded()[flat]
    flat[begin[1:] - 1] = 0
    space = flat == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    kept = np.flatnonzero(keep)
    starts = np.searchsorted(kept, begin)
    return flat[kept], starts, kept - np.repeat(begin[:-1], np.diff(starts))


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of all runs of Q characters."""
    out = np.zeros(max(0, len(codes) - Q + 1), np.uint64)
    for i in range(Q):
        out = out * np.uint64(0x100000001B3) + codes[i : i + len(out)]
    return mix(out)


class Passages:
    """Benchmark passages with an index of their q-grams."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        codes, starts, _ = fold([text for _, text in items])
        self.codes = [codes[a : b - 1] for a, b in zip(starts, starts[1:])]
        self.ids = [i for i, _ in items]
        use = [k for k, c in enumerate(self.codes) if len(c) >= LEAST_CHARS]
        self.short = self._short_passages()
        self.edits = np.array([int(len(c) * ERROR_RATE) for c in self.codes], np.int64)
        self.bound = np.array([len(c) + 1 - Q * (int(len(c) * ERROR_RATE) + 1) for c in self.codes], np.int64)
        hashes = [gram_hashes(self.codes[k]) for k in use] or [np.zeros(0, np.uint64)]
        item = np.repeat(np.array(use, np.int64), [len(h) for h in hashes] if use else [])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order] if use else place, place[order]
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.hashes >> np.uint64(42)] = True
        # A matching region is covered by so many windows that one holds at least this many shared q-grams.
        self.dense = min((int(self.bound[k] // ((len(self.codes[k]) + self.edits[k]) // WINDOW + 2)) for k in use), default=WINDOW + 1)

    def _short_passages(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By length, the sorted hashes of all short passages that hold a letter or digit, and their numbers."""
        by_length: dict[int, list[tuple[int, int]]] = {}
        for k, codes in enumerate(self.codes):
            text = "".join(map(chr, codes)).strip() if len(codes) < LEAST_CHARS else ""
            if any(map(str.isalnum, text)):
                self.codes[k] = codes = np.array([ord(c) for c in text], np.uint32)
                by_length.setdefault(len(codes), []).append((int(span_hasher(codes)(np.array([0]), np.array([len(codes)]))[0]), k))
        return {n: (np.array([h for h, _ in sorted(found)], np.uint64), np.array([k for _, k in sorted(found)])) for n, found in by_length.items()}

    def search_short(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, start, end) of every place in ``codes`` where a short passage stands between word borders."""
        if not self.short:
            return []
        joined = _joined()[codes]
        border = np.ones(len(codes) + 1, bool)
        border[1:-1] = ~(joined[1:] & joined[:-1])
        at, hashes, found = np.flatnonzero(border), span_hasher(codes), []
        for n, (known, items) in self.short.items():
            first = at[at + n <= len(codes)]
            first = first[border[first + n]]
            spans = hashes(first, first + n)
            low, high = np.searchsorted(known, spans, "left"), np.searchsorted(known, spans, "right")
            for i in np.flatnonzero(low < high):
                found += [(int(k), int(first[i]), int(first[i]) + n) for k in items[low[i] : high[i]] if np.array_equal(codes[first[i] : first[i] + n], self.codes[k])]
        return found

    def search(self, codes: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every passage found in one text."""
        at = np.flatnonzero(self.bits[hashes >> np.uint64(42)])
        first = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        item, diagonal = self.item[entry], np.repeat(at, count) - self.place[entry]
        step = self.edits[item] + 1
        band = (diagonal + (1 << 40)) // step
        keys, shared = np.unique(np.concatenate([(item << 44) + band, (item << 44) + band - 1]), return_counts=True)
        found = []
        for key in keys[shared >= self.bound[keys >> 44]]:
            k = int(key >> 44)
            low = int(key & ((1 << 44) - 1)) * int(step_of := self.edits[k] + 1) - (1 << 40)
            if match := align(self.codes[k], codes, low, low + 2 * int(step_of) - 1, int(self.edits[k])):
                found.append((k, *match))
        # Neighbouring bands and repeats may show the same passage again; the closest place stands for it.
        best = {}
        for k, start, end, edits in found:
            if k not in best or (edits, start) < (best[k][2], best[k][0]):
                best[k] = (start, end, edits)
        return [(k, *best[k]) for k in sorted(best)]


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Best place of the passage on the diagonals low - budget to high + budget, if within the budget: (start, end, edits)."""
    low, high = low - budget, high + budget
    width, n = high - low + 1, len(passage)
    padded = np.zeros(n + width, np.uint32)
    a, b = max(0, low), min(len(text), low + len(padded))
    if a >= b:
        return None
    padded[a - low : b - low] = text[a:b]
    if budget and (exact := _exact(passage, padded, width)) is not None:
        return exact + low, exact + low + n, 0
    far = n + width
    cost = np.zeros(width, np.int64)  # cost[d]: cheapest alignment of the passage so far that ends on diagonal low + d
    start = np.arange(width)
    for i in range(n):
        other = cost + (padded[i : i + width] != passage[i])
        skip = np.append(cost[1:] + 1, far)
        begun = np.where(skip < other, np.append(start[1:], 0), start)
        best = np.minimum(other, skip)
        # Extra text characters: the cheapest cell to the left, plus the distance.
        level = (best - np.arange(width)) * (width + 1) + np.arange(width)
        source = np.minimum.accumulate(level) % (width + 1)
        cost, start = best[source] + np.arange(width) - source, begun[source]
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    return max(0, int(start[end]) + low), min(len(text), n + end + low), int(cost[end])


def _exact(passage: np.ndarray, text: np.ndarray, width: int) -> int | None:
    found = text.tobytes().find(passage.tobytes())
    while found >= 0 and found % 4:
        found = text.tobytes().find(passage.tobytes(), found + 1)
    return found // 4 if 0 <= found // 4 < width and found >= 0 else None


@lru_cache(2)
def _passages(items: tuple[tuple[int, str], ...]) -> Passages:
    return Passages(items)


def find_passages(texts: list[str | None], items: tuple[tuple[int, str], ...]) -> list[list[tuple[int, int, int, int]]]:
    """For each text, the passages in it as (item_id, start, end, edits), in code points of the text."""
    passages, out = _passages(items), []
    for a, b in slices(texts):
        codes, starts, places = fold(texts[a:b])
        hashes = gram_hashes(codes)
        hits = np.zeros(-(-len(codes) // WINDOW) * WINDOW, np.uint8)
        hits[: len(hashes)] = passages.bits[hashes >> np.uint64(42)]
        dense = np.flatnonzero(hits.reshape(-1, WINDOW).sum(1) >= passages.dense) * WINDOW
        # A window at the border of two texts counts for both.
        first, last = np.searchsorted(starts, dense, "right") - 1, np.searchsorted(starts, np.minimum(dense + WINDOW, len(codes)), "left") - 1
        wanted = {int(k) for lo, hi in zip(first, last) for k in range(lo, hi + 1)}
        short: dict[tuple[int, int], tuple[int, int]] = {}
        for item, start, end in passages.search_short(codes):
            k = int(np.searchsorted(starts, start, "right")) - 1
            short[k, item] = min(short.get((k, item), (start, end)), (start, end))
        for k in range(b - a):
            found = []
            if k in wanted:
                lo, hi = starts[k], starts[k + 1] - 1
                where = places[lo : hi + 1]
                for item, start, end, edits in passages.search(codes[lo:hi], hashes[lo : max(lo, hi - Q + 1)]):
                    found.append((passages.ids[item], int(where[start]), int(where[end - 1]) + 1, edits))
            out.append(found)
        for (k, item), (start, end) in sorted(short.items()):
            out[a + k].append((passages.ids[item], int(places[start]), int(places[end - 1]) + 1, 0))
    return out


def _search(sent: Broadcast):
    @F.pandas_udf(MATCHES)
    def search(text: pd.Series) -> pd.Series:
        names = ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, m)) for m in found] for found in find_passages(text.tolist(), sent.value)], dtype=object)

    return search


def passage_matches(docs: DataFrame, benchmark: DataFrame, column: str = "matches") -> DataFrame:
    """``docs`` with a column of the benchmark passages in each text: item_id, start, end and edits.

    ``docs`` needs text, ``benchmark`` item_id and text; other columns of
    ``docs`` stay, but one named like the new column is replaced. A passage
    repeated within a text is reported once, at its closest place. Null and
    empty texts have no matches; passages under LEAST_CHARS characters match
    unchanged and between word borders only; those that are null or without a
    letter or digit match nothing, as does an empty benchmark. The
    benchmark is sent to the executors in parts of bounded size, with one pass
    over the texts for each.
    """
    items = benchmark.filter(F.length("text") > 0).select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // PASS_CHARS)
    found: list[Column] = [F.array().cast(MATCHES)]
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        sent = docs.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, chosen.collect()), key=lambda r: (r[0] is None, r))))
        found.append(_search(sent)("text"))
    return docs.withColumn(column, F.concat(*found))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    return passage_matches(docs, benchmark, "_matches").filter(F.size("_matches") == 0).select(*docs.columns)
