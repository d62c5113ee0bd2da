"""Toxicity classifier over character n-grams.

Each n-gram that a text contains contributes its naive Bayes log-count ratio
(how much more often it occurs in toxic than in clean texts) times a weight
learnt by logistic regression on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpulse.llm.text_arrays import code_points, slices
from sheetpulse.sources.state import stored

LENGTHS = (4, 5, 6)
BITS = 22
#: Labelled texts per class that the model is fitted on.
PER_CLASS = 1500
#: N-grams kept, those that tell the classes apart best.
FEATURES = 20_000
#: Standard deviations by which a bucket's toxic count must differ from chance; less lets thousands of chance finds in.
SURPRISE = 4.0
#: Characters (or features of texts) handled at a time, few enough to keep a worker small.
SLICE = 100_000
#: Tasks that read the labelled texts.
TASKS = 12


def gram_buckets(texts: list[str | None]):
    """For each n-gram length: the bucket of every n-gram of the lower-cased texts, and the text that it is in (-1 if in two)."""
    codes, begin = code_points([(t or "").lower() for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(begin))
    rolling = codes.astype(np.uint64)
    for n in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in LENGTHS:
            yield ((rolling ^ np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS), owner, n


def contained(texts: list[str | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (text, bucket) among the wanted buckets."""
    pairs = [np.zeros(0, np.int64)]
    for a, b in slices(texts, SLICE):
        for buckets, owner, n in gram_buckets(texts[a:b]):
            at = np.flatnonzero(wanted[buckets])
            at = at[owner[at] == owner[at + n - 1]]
            pairs.append(np.unique((owner[at].astype(np.int64) + a << BITS) | buckets[at].astype(np.int64)))
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """``weights`` holds the contribution of each bucket in ``buckets``."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic for each text."""
        if not hasattr(self, "_table"):
            self._table = np.zeros(1 << BITS, np.float32)
            self._table[self.buckets] = self.weights
            self._wanted = self._table != 0
        text, bucket = contained(texts, self._wanted)
        total = np.bincount(text, self._table[bucket], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def bucket_counts(examples: DataFrame) -> DataFrame:
    """(bucket, seen, in_toxic): how many texts, and how many toxic ones, contain an n-gram of the bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        everything = np.ones(1 << BITS, bool)
        seen, in_toxic = np.zeros(1 << BITS, np.int32), np.zeros(1 << BITS, np.int32)
        for batch in batches:
            texts, toxic = batch["text"].tolist(), batch["toxic"].to_numpy()
            for a, b in slices(texts, SLICE):
                text, bucket = contained(texts[a:b], everything)
                for counts, own in ((seen, bucket), (in_toxic, bucket[toxic[a:b][text] == 1])):
                    place, n = np.unique(own, return_counts=True)
                    counts[place] += n.astype(np.int32)
        bucket = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": bucket, "seen": seen[bucket], "in_toxic": in_toxic[bucket]})

    counted = examples.select("text", "toxic").mapInPandas(count, "bucket int, seen long, in_toxic long")
    return counted.groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("in_toxic").alias("in_toxic"))


def telling_buckets(examples: DataFrame, toxic: int, clean: int) -> pd.DataFrame:
    """The FEATURES buckets that tell the classes apart best, with their log-count ratios, by bucket."""
    # How far the toxic count lies from what independence would give, in standard deviations.
    expected = F.col("seen") * toxic / (toxic + clean)
    surprise = F.abs(F.col("in_toxic") - expected) / F.sqrt(expected * clean / (toxic + clean) + 1e-9)
    best = (
        bucket_counts(examples).filter("seen >= 4").withColumn("surprise", surprise).filter(F.col("surprise") > SURPRISE)
        .orderBy(F.desc("surprise"), "bucket").limit(FEATURES).toPandas().sort_values("bucket", ignore_index=True)
    )
    best["ratio"] = np.log((best.in_toxic + 1) / (toxic + 2)) - np.log((best.seen - best.in_toxic + 1) / (clean + 2))
    return best[["bucket", "ratio"]]


def regression(row: np.ndarray, column: np.ndarray, labels: np.ndarray, ratio: np.ndarray, rounds: int = 300, ridge: float = 1e-3):
    """Weights of the features and a bias; text ``row[i]`` has feature ``column[i]``, whose value is its ratio."""
    parts = [slice(i, i + SLICE) for i in range(0, len(row), SLICE)]

    def sums(into: np.ndarray, values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
        return sum((np.bincount(into[p], values[of[p]], n) for p in parts), np.zeros(n))

    share = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())  # both classes weigh the same
    weight, bias = np.zeros(len(ratio)), 0.0
    mean, square = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for t in range(1, rounds + 1):
        guess = 1 / (1 + np.exp(-np.clip(sums(row, ratio * weight, column, len(labels)) + bias, -500, 500)))
        wrong = (guess - labels) * share
        slope = np.append(ratio * sums(column, wrong, row, len(ratio)) + ridge * weight, wrong.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.04 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return weight, bias


def fit(examples: DataFrame, toxic_share: float) -> ToxicityModel:
    """Fit the classifier on ``examples`` (doc_id, text, toxic); ``toxic_share`` is the share of toxic texts where it will be used.

    Texts are read in parallel tasks. One task then fits the weights, on the
    texts' feature numbers alone. With one class only, or without examples,
    every text gets ``toxic_share``, kept a millionth away from 0 and 1.
    """
    toxic_share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    prior = float(np.log(toxic_share / (1 - toxic_share)))
    size = dict(map(tuple, examples.groupBy("toxic").count().collect()))
    if len(size) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), prior)
    best = telling_buckets(examples, size[1], size[0])
    buckets, ratio = best["bucket"].to_numpy(np.int64), best["ratio"].to_numpy(float)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.zeros(1 << BITS, bool)
        wanted[buckets] = True
        for batch in batches:
            text, bucket = contained(batch["text"].tolist(), wanted)
            cuts = np.searchsorted(text, np.arange(1, len(batch)))
            found = np.split(np.searchsorted(buckets, bucket).astype(np.int32), cuts)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "features": found})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        column = np.concatenate(rows["features"].tolist())
        row = np.repeat(np.arange(len(rows), dtype=np.int32), rows["features"].map(len))
        weight, bias = regression(row, column, rows["toxic"].to_numpy(float), ratio)
        yield pd.DataFrame({"weight": [weight], "bias": [bias]})

    fitted = (
        examples.mapInPandas(features, "doc_id long, toxic int, features array<int>")
        .repartition(1).sortWithinPartitions("doc_id", "toxic").mapInPandas(weigh, "weight array<double>, bias double").first()
    )
    return ToxicityModel(buckets, np.array(fitted["weight"]) * ratio, fitted["bias"] + prior)


def train(docs: DataFrame, labels: DataFrame, seed: int = 3) -> ToxicityModel:
    """Fit on up to PER_CLASS documents of each class.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic; rows without a
    label of 0 or 1 are left out, and repeated ones count once. The documents
    are chosen by hash of the id; of several with the same id, the smallest
    text is taken. No text reaches the driver.
    """
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int")).distinct()
    counts = dict(map(tuple, labels.groupBy("toxic").count().collect()))
    pick = lambda toxic: labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64(F.lit(seed), "_id"), "_id").limit(PER_CLASS)
    examples = (
        docs.select("doc_id", "text").join(F.broadcast(pick(0).unionByName(pick(1))), F.col("doc_id") == F.col("_id"))
        .groupBy(F.col("doc_id").cast("long"), "toxic").agg(F.min("text").alias("text")).repartition(TASKS)
    )
    return fit(stored(examples, "labelled-texts"), counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """Probability that the column ``text`` of ``docs`` is toxic; null counts as empty, and empty texts get the model's base rate."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(text.tolist()))

    return score("text")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that the model finds clean, with their own columns."""
    return docs.filter(toxicity(docs, model) < threshold)
