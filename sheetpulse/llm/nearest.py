"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length into buckets. A query's worst score so far,
divided by its own length and the longest vector of a bucket, is the cosine
that a vector must reach there. Above 1 the whole bucket is skipped (length
pruning). Where it is high, a bound on the query's largest coordinate leaves
few vectors (coordinate pruning); elsewhere the bucket's products are computed
together. Nothing is estimated: every vector left out provably scores less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.sources.state import stored

#: Queries sent to the executors at a time.
QUERY_BLOCK = 20_000
#: The longest vectors, searched first so that every bucket starts with a useful bound.
FIRST_VECTORS = 1_000
BUCKET = 1_024
#: Local cosine from which single coordinates prune well enough to look at queries one by one.
COORDINATE_COSINE = 0.8


class Best:
    """The k highest scores of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int, bound: np.ndarray | None = None):
        self.k = k
        self.query = self.id = self.score = np.zeros(0, np.int64)
        self.bound = np.full(queries, -np.inf) if bound is None else bound.copy()

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, score = (np.concatenate(p) for p in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.id, self.score = query[rank < self.k], ids[order][rank < self.k], score[order][rank < self.k]
        full = rank == self.k - 1
        self.bound[query[full]] = np.maximum(self.bound[query[full]], score[order][full])


def search_bucket(best: Best, query_ids: np.ndarray, queries: np.ndarray, query_norms: np.ndarray, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> None:
    """Add the bucket's vectors that can be among a query's best."""
    with np.errstate(divide="ignore", invalid="ignore"):
        # A little slack keeps rounding from pruning a tie.
        cosine = np.nan_to_num(best.bound / (query_norms * norms.max()), nan=-np.inf, posinf=np.inf, neginf=-np.inf) - 1e-9
    cosine = np.where(best.bound <= 0, -np.inf, cosine)
    single = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
    together = np.flatnonzero(cosine < COORDINATE_COSINE)
    found = []
    if len(together):
        products = queries[together] @ vectors.T
        q, v = np.nonzero(products >= best.bound[together, None])
        found.append((together[q], v, products[q, v]))
    units = vectors / np.maximum(norms, 1e-300)[:, None] if len(single) else None
    for q in single:
        focus = np.argmax(np.abs(queries[q]))
        x, least = queries[q, focus] / query_norms[q], cosine[q]
        reach = np.sqrt(max(0.0, (1 - x * x) * (1 - least * least))) + 1e-9
        v = np.flatnonzero(np.abs(units[:, focus] - x * least) <= reach if abs(x) <= least else units[:, focus] * np.sign(x) >= abs(x) * least - reach)
        products = vectors[v] @ queries[q]
        v, products = v[products >= best.bound[q]], products[products >= best.bound[q]]
        found.append((np.full(len(v), q), v, products))
    if found:
        q, v, score = (np.concatenate(p) for p in zip(*found))
        other = query_ids[q] != ids[v]
        best.add(q[other], ids[v[other]], score[other].astype(np.int64))


def search(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Search vectors in buckets of like length, the longest first."""
    norms, query_norms = np.sqrt((vectors**2).sum(1)), np.sqrt((queries**2).sum(1))
    order = np.argsort(-norms, kind="stable")
    for i in range(0, len(order), BUCKET):
        part = order[i : i + BUCKET]
        search_bucket(best, query_ids, queries, query_norms, ids[part], vectors[part], norms[part])


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), np.float64)


def _searcher(sent: Broadcast, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries, bound = sent.value
        best = Best(len(query_ids), k, bound)
        for batch in batches:
            search(best, query_ids, queries, batch["vec_id"].to_numpy(), _matrix(batch["vector"]))
        yield pd.DataFrame({"query_id": query_ids[best.query], "vec_id": best.id, "score": best.score})

    return run


def top_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the largest inner products.

    ``vectors`` has a unique vec_id and ``vector``, an array of whole numbers
    whose products stay below 2**53; other columns are left out. ``is_query``
    is an SQL condition on vec_id. A query's own row is no candidate. Equal
    scores rank by smaller vec_id. Null vectors and those with a null element
    take no part; only vectors of equal dimension are compared. With fewer than
    k candidates all are returned; an empty table gives an empty result.

    Queries are handled in blocks of QUERY_BLOCK, each sent to all executors
    with a lower bound on its k-th score, and each task returns at most k
    vectors per query.
    """
    vectors = vectors.filter("vec_id is not null and vector is not null and forall(vector, x -> x is not null)").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("dimension"),
        F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("square"),
    )
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    sizes = vectors.groupBy("dimension").agg(F.count_if(F.expr(is_query)).alias("queries")).filter("queries > 0").collect()
    for dimension, count in sorted(map(tuple, sizes)):
        same = vectors.filter(F.col("dimension") == dimension)
        longest = same.orderBy(F.desc("square"), "vec_id").limit(FIRST_VECTORS).select("vec_id", "vector").toPandas()
        buckets = same.repartitionByRange(F.desc("square"), "vec_id").select("vec_id", "vector")
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            chosen = same.filter(is_query).filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
            rows = chosen.select("vec_id", "vector").toPandas().sort_values("vec_id")
            if not len(rows):
                continue
            query_ids, queries = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            first = Best(len(rows), k)
            search(first, query_ids, queries, longest["vec_id"].to_numpy(), _matrix(longest["vector"]))
            sent = vectors.sparkSession.sparkContext.broadcast((query_ids, queries, first.bound))
            found = found.unionByName(stored(buckets.mapInPandas(_searcher(sent, k), "query_id long, vec_id long, score long"), "nearest"))
            sent.destroy()  # the block's result is stored
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
