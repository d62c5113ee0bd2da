"""Choosing documents that resemble a target corpus, by importance resampling.

Both corpora are described by how often the runs of words fall into a fixed
number of buckets. A bucket's gain says how much commoner it is in the target,
and a document's weight is the mean gain of its runs. Adding seeded Gumbel
noise to the weights and taking the highest sums draws documents without
replacement, in proportion to how much likelier the target makes them.

Words are found in UTF-8 bytes: one table lower-cases A-Z and blanks every
separator, so that ``bytes.split`` yields the words. The checksum of a run is
continued from that of the run one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.sources.state import stored

#: Keeps digits, a-z and all non-ASCII bytes, lower-cases A-Z, blanks the rest.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 1_000_000


def run_checksums(text: bytes, longest: int) -> Iterator[list[int]]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by one space.

    Yields lists of checksums; the first list of each piece of the text holds its single words.
    """
    plain, start, carried = text.translate(WORD_BYTES), 0, []
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        words = carried + plain[start:end].split()
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        for n in range(1, longest + 1):
            # Runs that end among the carried words were counted with the piece before.
            yield sums[max(0, len(carried) - n + 1):]
            sums = list(map(crc32, spaced[n:], sums))
        carried = words[len(words) - longest + 1:] if longest > 1 else []
        start = end


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` (one column, text) fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[int] = Counter()
        for text in (t for b in batches for t in b["text"] if t):
            for sums in run_checksums(text, longest):
                counts.update((np.array(sums, np.int64) % buckets).tolist())
        yield pd.DataFrame({"bucket": list(counts.keys()), "n": list(counts.values())}, dtype="int64")

    found = texts.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, one count added to each."""
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = lambda s, t: (t + 1.0) * (in_corpus + buckets) / ((s + 1.0) * (in_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the seed and the id alone; a null id counts as empty text."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` percent of those with ``least_words`` words.

    ``docs`` needs doc_id and text, ``target`` text; other columns are left
    out. Returns doc_id, n_features (runs of up to ``longest`` words), weight,
    score (weight and noise), and rank, 1 being drawn first; rank is null for
    documents that were not drawn. Null and texts without words have no
    features, weight 0 and are never drawn. Ties go to the smaller doc_id.
    Repeated rows count and are drawn each for itself. An empty table gives an
    empty result, and an empty target favours rare runs.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = features = total = 0
                for place, sums in enumerate(run_checksums(text or b"", longest)):
                    words += len(sums) if place % longest == 0 else 0
                    features += len(sums)
                    total += int(gains[np.array(sums, np.int64) % buckets].sum())
                rows.append((words, features, total // features if features else 0))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], index=batch.index)], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    weighed = stored(weighed, "weighed-documents").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))

    # Scores are whole numbers within a narrow range, so counting them finds the cut without sorting documents.
    enough = F.col("n_words") >= least_words
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    levels = weighed.filter(enough).groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn("above", above)
    quota = (levels.agg(F.sum("n")).first()[0] or 0) * percent // 100
    lowest = levels.filter(F.col("above") < quota).agg(F.min("score")).first()[0]
    near = enough & F.lit(lowest is not None) & (F.col("score") >= F.lit(lowest or 0))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "weight"))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = weighed.filter(near).join(levels.select("score", "above"), "score").withColumn("place", place)
    return ranked.select(*columns, F.when(F.col("place") <= quota, F.col("place")).cast("long").alias("rank")).unionByName(
        weighed.filter(~near).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
