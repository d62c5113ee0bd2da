"""Near-duplicate documents found through compressed MinHash registers.

1. Every set of word shingles is dealt into buckets by hash. Of the least hash
   in a bucket, a register keeps the number of leading zeros and the ten bits
   after them. Buckets that a small set leaves empty are filled by dealing its
   shingles again under other hashes, twice as often each time, so that two
   registers agree as often as the sets overlap, whatever their sizes.
2. Registers are hashed in bands. Documents that share a band are connected to
   clusters; sets alike enough to link share one but for about one pair in 10**8.
3. Within a cluster, the share of equal registers, less the share expected to
   agree by chance, estimates the similarity. Pairs that may reach the
   threshold are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpulse.llm.components import connected_components
from sheetpulse.llm.similarity import shingle_sets
from sheetpulse.llm.text_arrays import mix, slices
from sheetpulse.sources.state import stored

BANDS = 42
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
HASH_BITS = 56
MANTISSA_BITS = 10
#: Shingles in a block of documents; two blocks are compared in one task.
BLOCK_SHINGLES = 500_000


def can_link(size: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set of this size can link with one that isn't equal to it."""
    return 100 * size >= percent * (size + 1)


def registers(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers per set; ``starts`` tells where each set begins in ``sets``, and where the last ends.

    Of a float, the exponent and first bits of the fraction are just the
    leading zeros and mantissa of a whole number. Empty sets have zeros.
    """
    size = np.diff(starts)
    out = np.zeros((len(size), REGISTERS), np.uint16)
    rows = np.flatnonzero(size > 0)
    copies = 1
    while len(rows):
        begin = np.concatenate([[0], np.cumsum(size[rows])])
        shingle = sets[np.arange(begin[-1]) + np.repeat(starts[rows] - begin[:-1], size[rows])]
        row = np.repeat(np.arange(len(rows)) * REGISTERS, size[rows])
        least = np.full(len(rows) * REGISTERS, 2**64 - 1, np.uint64)
        for copy in range(copies, 2 * copies):
            hashes = mix(shingle + np.uint64(copy * 0x9E3779B97F4A7C15 % 2**64))
            bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(least, row + bucket, mix(hashes) >> np.uint64(64 - HASH_BITS))
        found = ((least.astype(np.float64) + 1.0).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1022 << MANTISSA_BITS)
        found = np.where(least < 2**64 - 1, found, 0).astype(np.uint16).reshape(-1, REGISTERS)
        out[rows] = np.where(out[rows] == 0, found, out[rows])
        rows = rows[(out[rows] == 0).any(1)]
        copies *= 2
    return out


def band_keys(regs: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row of registers."""
    parts = regs.reshape(len(regs), BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_REGISTERS):
        keys = mix((keys << np.uint64(16)) + keys + parts[:, :, i])
    return keys.view(np.int64)


def chance_agreement(size: int, others: np.ndarray) -> np.ndarray:
    """Share of registers of a set and of unrelated ones expected to agree by chance, given the sizes."""
    zeros = np.arange(HASH_BITS)
    at_level = lambda n: (1 - 0.5 ** (zeros + 1.0)) ** n - (1 - 0.5**zeros) ** n
    in_bucket = lambda n: np.maximum(np.asarray(n, float) / REGISTERS, 1.0)
    return at_level(in_bucket(others)[:, None]) @ at_level(in_bucket(size)) / 2**MANTISSA_BITS


def estimated_similarity(regs: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with others, from their registers, corrected for chance agreement."""
    chance = chance_agreement(size, sizes)
    return ((others == regs).mean(1) - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """An estimate this low has a chance of about one in 10**9 if the sets reach ``percent`` percent."""
    share = percent / 100
    return share - 6 * (share * (1 - share) / REGISTERS) ** 0.5


def links_between(sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the same groups as all links do; if there are two blocks, only pairs across them count."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sets, block = [sets[k] for k in order], block[order]
    size = np.array([len(s) for s in sets], np.int64)
    regs = registers(np.concatenate(sets), np.concatenate([[0], np.cumsum(size)]))
    across, least = block.min() != block.max(), least_estimate(percent)
    group, links = np.arange(len(sets)), []
    for i in np.flatnonzero(size):
        others = np.arange(i + 1, np.searchsorted(size, size[i] * 100 // percent, "right"))
        others = others[group[others] != group[i]]
        if across:
            others = others[block[others] != block[i]]
        if not len(others):
            continue
        for j in others[estimated_similarity(regs[i], regs[others], size[i], size[others]) >= least]:
            if group[i] != group[j]:
                at = np.minimum(np.searchsorted(sets[j], sets[i]), size[j] - 1)
                shared = int((sets[j][at] == sets[i]).sum())
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((order[i], order[j]))
                    group[group == group[j]] = group[i]
    return links


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document the size and fingerprint of its set, and the keys of its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].tolist()
            for a, b in slices(texts):
                sets, starts = shingle_sets(texts[a:b], words)
                size = np.diff(starts)
                total = lambda salt: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64)])[starts])
                keys, linkable = [[]] * (b - a), np.flatnonzero((size > 0) & can_link(size, percent))
                if len(linkable):
                    own = np.concatenate([sets[starts[k] : starts[k + 1]] for k in linkable])
                    found = band_keys(registers(own, np.concatenate([[0], np.cumsum(size[linkable])])))
                    for k, row in zip(linkable, found):
                        keys[k] = row
                yield pd.DataFrame({
                    "doc_id": ids[a:b].to_numpy(), "n_shingles": size,
                    "print_a": total(0).view(np.int64), "print_b": total(0x5555555555555555).view(np.int64), "keys": keys,
                })

    # Ids travel as text, so that pandas can't round them where some are null.
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(sketch, "doc_id string, n_shingles long, print_a long, print_b long, keys array<long>")
    return stored(rows.withColumn("doc_id", F.col("doc_id").cast("long")), "minhash-sketches")


def _clusters(sketches: DataFrame) -> DataFrame:
    """(node, component): fingerprints of sets connected by shared bands."""
    keys = sketches.select(F.col("print_a").alias("node"), F.explode("keys").alias("key"))
    # Few bands occur in different sets. Stored, their number is known, so that a short list is broadcast.
    shared = stored(keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").drop("last"), "shared-bands")
    return connected_components(keys.join(shared, "key").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _tiles(members: DataFrame) -> DataFrame:
    """(doc_id, tile, block): blocks of each cluster's documents, every two of which meet in one tile."""
    load = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("docs"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(load.filter("docs > 1"), "cluster").withColumn("block", block)
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "block", F.concat_ws(".", "cluster", F.least("block", "other"), F.greatest("block", "other")).alias("tile")
    )


def _verified(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links within each tile; ``texts`` has tile, block, doc_id and text."""

    def links_of(rows: list[tuple]) -> pd.DataFrame:
        ids, block, texts = zip(*rows)
        sets = []
        for a, b in slices(texts):
            flat, starts = shingle_sets(list(texts[a:b]), words)
            sets += [flat[i:j].copy() for i, j in zip(starts, starts[1:])]
        found = links_between(sets, np.array(block), percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, rows = None, []
        for key, *row in chain.from_iterable(zip(b["tile"], b["doc_id"], b["block"], b["text"]) for b in batches):
            if key != tile and rows:
                yield links_of(rows)
                rows = []
            tile = key
            rows.append(tuple(row))
        if rows:
            yield links_of(rows)

    sorted_tiles = texts.repartition("tile").sortWithinPartitions("tile").select("tile", "doc_id", "block", "text")
    return sorted_tiles.mapInPandas(verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``docs`` needs doc_id and text; other columns are left out. component_id is
    the smallest doc_id reachable over links of at least ``percent`` percent
    similarity (80 to 100) between sets of ``words``-word shingles; ``kept`` marks
    the document that it names. Words are runs without ASCII white space; A-Z
    count as a-z. A text with fewer words is one shingle; null, empty and blank
    texts have none and link with nothing. Rows with the same id are one
    document, rows without an id are kept and link with nothing, and an empty
    table gives an empty result.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    sketches = _sketches(docs, words, percent)
    same = ["n_shingles", "print_a", "print_b"]
    firsts = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"))
    # One document speaks for all with the same set.
    members = _clusters(sketches).join(firsts, F.col("node") == F.col("print_a")).select(
        F.col("first").alias("doc_id"), "n_shingles", F.col("component").alias("cluster")
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(_tiles(members), "doc_id")
    groups = connected_components(_verified(texts, words, percent)).withColumnRenamed("node", "first")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return (
        sketches.drop("keys").join(firsts, same, "left").join(groups, "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
