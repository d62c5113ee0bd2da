"""Groups of documents whose sets of word shingles are alike.

Two documents link when intersection / union of their shingle sets reaches a
threshold. All links are found, in four steps:

1. Every set is cut into parts by shingle hash, more for larger sets. Linked
   sets differ in so few shingles that one of their rarest parts must be equal,
   so only documents sharing such a part are compared at all. How common parts
   are is counted first, in an array of fixed size: parts that meet in a slot
   only look commoner, the same to all documents, so no link is lost.
2. Documents connected by shared parts form clusters. Sets that are equal are
   represented by one document.
3. A cluster is dealt into tiles: pairs of blocks of documents in the same or
   the next size band, each small enough for one task.
4. In a tile, bitmaps of hashed shingles bound every overlap from above, and
   pairs that pass are checked on the sorted sets. Pairs that are already
   connected are left out, as they can't change the groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpulse.llm.components import connected_components
from sheetpulse.llm.rows import numbered
from sheetpulse.llm.text_arrays import mix, offsets, slices, word_hashes
from sheetpulse.sources.state import stored

#: Sets up to this size are cut into single shingles.
FINE_SIZE = 64
#: Shingles in a block of a tile.
BLOCK_SHINGLES = 500_000
BITMAP_WORDS = 16
#: Slots in which parts are counted, up to 255, and slots in a piece of that array.
COUNT_SLOTS = 2**26
COUNT_PIECE = 2**20


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin.

    A text with fewer words than a shingle has is one shingle; one without words has none.
    """
    hashes, begin = word_hashes(texts)
    lengths = np.diff(begin)
    counts = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    starts = offsets(counts)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        rolled[: len(hashes) - i] = mix(rolled[: len(hashes) - i] + hashes[i:])
    out = rolled[np.arange(starts[-1]) + np.repeat(begin[:-1] - starts[:-1], counts)]
    for k in np.flatnonzero((lengths > 0) & (lengths < words)):
        whole = np.zeros(1, np.uint64)
        for h in hashes[begin[k] : begin[k + 1]]:
            whole = mix(whole + h)
        out[starts[k]] = mix(whole + np.uint64(lengths[k]))[0]
    for a, b in zip(starts, starts[1:]):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[starts[:-1][counts > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[starts]


def part_signatures(sets: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, level, signature) of the non-empty parts of each set.

    Size bands double. In a band all sets are cut alike; a set that can be the
    smaller partner of one in the next band is also cut as there, at its second
    level. Sets too small to link with any but an equal set have no parts.
    """
    size = np.diff(starts)
    band = np.zeros(len(size), np.int64)
    band[size > 0] = np.floor(np.log2(size[size > 0])).astype(np.int64)
    own = np.flatnonzero(most_different(size, percent) > 0)
    also = own[100 * size[own] >= percent * 2 ** (band[own] + 1)]
    doc, cut = np.concatenate([own, also]), np.concatenate([band[own], band[also] + 1])
    if not len(doc):
        return doc, doc, np.zeros(0, np.uint64)
    top = 2 ** (cut + 1)
    # Few parts to compare, yet many more non-empty ones than can differ.
    parts = np.where(top <= FINE_SIZE, 2**32, np.ceil(top * (100 - percent) / (0.7 * percent))).astype(np.uint64)
    begin = offsets(size[doc])
    entry = np.repeat(np.arange(len(doc)), size[doc])
    hashes = sets[np.arange(begin[-1]) + np.repeat(starts[doc] - begin[:-1], size[doc])]
    part = ((hashes >> np.uint64(32)) * parts[entry]) >> np.uint64(32)
    first = np.ones(len(part), bool)
    first[1:] = (part[1:] != part[:-1]) | (entry[1:] != entry[:-1])
    run = np.flatnonzero(first)
    owner = entry[run]
    salt = mix(part[run] + (cut[owner].astype(np.uint64) << np.uint64(40)))
    return doc[owner], (owner >= len(own)).astype(np.int64), mix(np.add.reduceat(mix(hashes), run) + salt)


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of this size and a linked one can differ in, all told."""
    return (100 - percent) * size // percent


def _slot(signature: np.ndarray) -> np.ndarray:
    return (signature & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def part_counts(docs: DataFrame, words: int, percent: int) -> dict[int, bytes]:
    """For each slot, how many parts fall into it, 255 meaning that or more, in compressed pieces (see ``unpacked``)."""

    def add(counts: np.ndarray, slots: np.ndarray, n: np.ndarray) -> None:
        counts[slots] = np.minimum(counts[slots] + n, 255)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNT_SLOTS, np.uint8)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                _, _, signature = part_signatures(*shingle_sets(texts[a:b], words), percent)
                add(counts, *np.unique(_slot(signature), return_counts=True))
        for i, piece in enumerate(counts.reshape(-1, COUNT_PIECE)):
            if piece.any():
                yield pd.DataFrame({"piece": [i], "counts": [zlib.compress(piece.tobytes(), 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, total = None, None
        for i, packed in chain.from_iterable(zip(b["piece"], b["counts"]) for b in batches):
            piece = np.frombuffer(zlib.decompress(packed), np.uint8)
            if i != place and total is not None:
                yield pd.DataFrame({"piece": [place], "counts": [zlib.compress(total.astype(np.uint8).tobytes(), 1)]})
            total = np.minimum(total + piece, 255) if i == place else piece.astype(np.int64)
            place = i
        if total is not None:
            yield pd.DataFrame({"piece": [place], "counts": [zlib.compress(total.astype(np.uint8).tobytes(), 1)]})

    kinds = "piece int, counts binary"
    merged = docs.select("text").mapInPandas(count, kinds).repartition("piece").sortWithinPartitions("piece").mapInPandas(merge, kinds)
    return {i: bytes(packed) for i, packed in merged.toLocalIterator()}


def unpacked(pieces: dict[int, bytes]) -> np.ndarray:
    counts = np.zeros(COUNT_SLOTS, np.uint8)
    for i, packed in pieces.items():
        counts[i * COUNT_PIECE : (i + 1) * COUNT_PIECE] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return counts


def rarest_parts(sets: np.ndarray, starts: np.ndarray, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, signature) of the parts of which linked sets have at least one in common, in order of documents.

    Linked sets differ in at most k parts. In any order that is the same for
    all, their first common part is among the first k + 1 of both. With the
    rarest first, passages that many documents share connect nothing unless a
    document consists of little else.
    """
    doc, level, signature = part_signatures(sets, starts, percent)
    common = counts[_slot(signature)]
    cut = 2 * doc + level
    order = np.lexsort((signature, common, cut))
    doc, cut, common, signature = doc[order], cut[order], common[order], signature[order]
    rank = np.arange(len(cut)) - np.searchsorted(cut, cut)
    kept = rank <= most_different(np.diff(starts), percent)[doc]
    return doc[kept], signature[kept]


def _sketches(words: int, percent: int, counts: Broadcast):
    """Per document: size and fingerprint of its set, and its rarest parts."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        common = unpacked(counts.value)
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for a, b in slices(texts):
                sets, starts = shingle_sets(texts[a:b], words)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets), dtype=np.uint64)])
                more = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0x5555555555555555)), dtype=np.uint64)])
                prints = np.diff(sums[starts]).view(np.int64)
                doc, signature = rarest_parts(sets, starts, percent, common)
                ends, signature = np.searchsorted(doc, np.arange(b - a + 1)), signature.view(np.int64)
                # Equal sets have equal parts: one of them speaks for all in the task.
                speaks = [p not in seen and not seen.add(p) for p in prints.tolist()]
                if len(seen) > 1_000_000:
                    seen.clear()
                yield pd.DataFrame({
                    "doc_id": ids[a:b], "n_shingles": np.diff(starts), "print_a": prints, "print_b": np.diff(more[starts]).view(np.int64),
                    "parts": [signature[ends[i] : ends[i + 1]] if speaks[i] else signature[:0] for i in range(b - a)],
                })

    return sketch


def linked_in_tile(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same groups as all links among the sets do."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sets = [sets[k] for k in order]
    size = np.array([len(s) for s in sets], np.int64)
    bitmap = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
    for k, s in enumerate(sets):
        bitmap[k, s & np.uint64(BITMAP_WORDS * 64 - 1)] = True
    bitmap = np.packbits(bitmap, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        end = np.searchsorted(size, size[i] * 100 // percent, "right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        # Each bit that only one of them has stands for a shingle that the other lacks.
        only_i = np.bitwise_count(bitmap[i] & ~bitmap[others]).sum(1, dtype=np.int64)
        only_j = np.bitwise_count(~bitmap[i] & bitmap[others]).sum(1, dtype=np.int64)
        most = np.minimum(size[i] - only_i, size[others] - only_j)
        for j in others[100 * most >= percent * (size[i] + size[others] - most)]:
            if group[i] == group[j]:
                continue
            at = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
            shared = int((sets[j][at] == sets[i]).sum())
            if 100 * shared >= percent * (size[i] + size[j] - shared):
                links.append((order[i], order[j]))
                group[group == group[j]] = group[i]
    return links


def _verify(words: int, percent: int):
    """Links within each tile; rows arrive sorted by tile."""

    def links_of(tile: list[tuple]) -> pd.DataFrame:
        ids = [doc_id for doc_id, _ in tile]
        sets = []
        for a, b in slices([text for _, text in tile]):
            flat, starts = shingle_sets([text for _, text in tile[a:b]], words)
            sets += [flat[i:j].copy() for i, j in zip(starts, starts[1:])]
        found = linked_in_tile(sets, percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, rows = None, []
        for key, *row in chain.from_iterable(zip(b["tile"], b["doc_id"], b["text"]) for b in batches):
            if key != tile and rows:
                yield links_of(rows)
                rows = []
            tile = key
            rows.append(tuple(row))
        if rows:
            yield links_of(rows)

    return verify


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """(doc_id, tile): blocks of each cluster to be compared with each other.

    ``members`` has doc_id, n_shingles and cluster. Small clusters are one tile.
    Tiles are named by a hash; two that share one are compared as a single tile, which finds the same links.
    """
    step = float(np.log(100 / percent)) * 1.0001
    banded = members.withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / step).cast("int"))
    load = banded.groupBy("cluster", "band").agg(F.sum("n_shingles").alias("load"), F.count(F.lit(1)).alias("docs"))
    clusters = load.groupBy("cluster").agg(
        F.sum("load").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("load") / BLOCK_SHINGLES).cast("int")))).alias("blocks"),
        F.sum("docs").alias("docs"),
    ).filter("docs > 1").drop("docs")
    placed = banded.join(clusters, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.element_at("blocks", F.col("band"))).cast("int"))
    count = lambda band: F.coalesce(F.try_element_at("blocks", band), F.lit(0))
    upto = lambda n: F.filter(F.sequence(F.lit(0), n), lambda j: j < n)
    name = lambda low, i, high, j: F.concat_ws(".", F.col("cluster"), low, i, high, j)
    band, block = F.col("band"), F.col("block")
    tiles = F.when(F.col("total") <= 2 * BLOCK_SHINGLES, F.array(F.col("cluster").cast("string"))).otherwise(F.concat(
        F.transform(upto(count(band)), lambda j: name(band, F.least(block, j), band, F.greatest(block, j))),
        F.transform(upto(count(band + 1)), lambda j: name(band, block, band + 1, j)),
        F.transform(upto(count(band - 1)), lambda j: name(band - 1, j, band, block)),
    ))
    return placed.select("doc_id", F.explode(tiles).alias("tile")).withColumn("tile", F.xxhash64("tile"))


def _candidate_links(sketches: DataFrame) -> DataFrame:
    """(a, b): links between fingerprints of sets that connect all pairs that could be alike."""
    parts = sketches.select(F.col("print_a").alias("node"), F.explode("parts").alias("part"))
    hubs = parts.groupBy("part").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").drop("last")
    return parts.join(hubs, "part").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``docs`` needs a unique doc_id and text; other columns are left out.
    component_id is the smallest doc_id reachable over links of at least
    ``percent`` percent (70 to 100) similarity between sets of ``words``-word
    shingles. Words are runs without ASCII white space; A-Z count as a-z. A
    text with fewer words is one shingle; null, empty and blank texts have
    none and link with nothing. An empty table gives an empty result.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = docs.sparkSession.sparkContext.broadcast(part_counts(docs, words, percent))
    sketches = stored(docs.mapInPandas(
        _sketches(words, percent, counts), "doc_id long, n_shingles long, print_a long, print_b long, parts array<long>"
    ), "shingle-sketches")
    counts.destroy()  # the sketches are stored, so no later step needs it
    same = ["n_shingles", "print_a", "print_b"]
    firsts = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    clusters = connected_components(_candidate_links(sketches))
    members = clusters.join(firsts, F.col("node") == F.col("print_a")).select(
        F.col("first").alias("doc_id"), "n_shingles", F.col("component").alias("cluster")
    )
    # Stored, so that the planner knows how few they are and moves no other texts.
    tiles = stored(_tiles(members, percent), "tiles")
    links = (
        docs.join(tiles, "doc_id").repartition("tile").sortWithinPartitions("tile").select("tile", "doc_id", "text")
        .mapInPandas(_verify(words, percent), "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("node", "first")
    return (
        sketches.drop("parts").join(firsts, same, "left").join(groups, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The row with the smallest id of every group, with its own columns.

    Rows are grouped each for itself, also if their id is null or occurs
    again; a row without an id is kept only if its whole group has none. The
    rows to leave out are listed first, so that texts stay where they are while that list is short.
    """
    rows = numbered(docs, "_row")
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    members = stored(members, "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = members.groupBy("component_id").agg(first.alias("_kept"))
    surplus = stored(members.join(kept, "component_id").filter("_row != _kept").select("_row"), "surplus-documents")
    return rows.join(surplus, "_row", "left_anti").select(*docs.columns)
