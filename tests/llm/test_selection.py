"""Resampling, MinHash groups and clusters on small made-up rows, held against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetpulse.llm import clustering, minhash, queries, resampling
from sheetpulse.llm.similarity import shingle_sets

WORDS = "sun moon star river stone cloud green light north water tree bird".split()
DOCS = "doc_id long, text string, n_words long, block string, cluster string, weight string"


def docs(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in rows], DOCS)


# --- resampling ---------------------------------------------------------------


def features(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [zlib.crc32(" ".join(run).encode()) % 10_000 for n in (1, 2) for run in zip(*(words[i:] for i in range(n)))]


def expected_draw(rows, target, percent, least):
    s = Counter(f for _, t in rows for f in features(t)[1])
    t = Counter(f for text in target for f in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    out = {}
    for i, text in rows:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words))
    enough = sorted((i for i in out if out[i][3] >= least), key=lambda i: (-out[i][2], i))
    rank = {i: place + 1 for place, i in enumerate(enough[: percent * len(enough) // 100])}
    return {i: (*row[:3], rank.get(i)) for i, row in out.items()}


def test_resampling_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(WORDS, rng.integers(1, 60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\x00--"), (203, "Größe, ДОМ x9 I'm\x7fhere " * 9), (204, rows[0][1]), (205, "A b" * 4000)]
    target = ["Sun moon sun moon", None, "tree bird größe", ""]
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs(spark, rows), bench).collect()}
    assert got == expected_draw(rows, target, 25, 20)
    assert sum(r[3] is not None for r in got.values()) > 10


def test_resampling_splits_long_texts_into_pieces(monkeypatch):
    text = " ".join(np.random.default_rng(1).choice(WORDS, 500)).encode()
    whole = Counter(s for sums in resampling.run_checksums(text, 3) for s in sums)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 40)
    assert Counter(s for sums in resampling.run_checksums(text, 3) for s in sums) == whole


def test_resampling_of_repeated_missing_and_no_rows(spark):
    text = " ".join(WORDS * 3)
    rows = docs(spark, [(1, text), (1, text), (None, text), (4, text)])
    got = resampling.resample(rows, rows.limit(0), percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4]
    assert resampling.resample(rows.limit(0), rows).collect() == []


# --- near duplicates ------------------------------------------------------------


def shingles(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)} - {()}


def expected_groups(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(rng, text, edits):
    words = text.split()
    for at in rng.integers(0, len(words), edits):
        words[at] = str(rng.integers(10**6))
    return " ".join(words)


@pytest.mark.parametrize("block", [500_000, 2_000])
def test_minhash_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(3)
    rows = []
    for length in (7, 8, 12, 25, 60, 200, 900):
        for _ in range(4):
            base = " ".join(map(str, rng.integers(0, 3000, length)))
            rows += [base, base.upper()] + [edited(rng, base, edits) for edits in (1, 1, 2, 3, max(1, length // 40), max(1, length // 30))]
    rows += [None, "", " \t", "one", "ONE", "one two", "two one", "Ä b c", "ä b c"]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows)]
    got = minhash.near_duplicate_groups(docs(spark, rows), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected_groups(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_register_estimates_follow_the_similarity():
    rng = np.random.default_rng(0)
    for size in (8, 40, 300, 5000):
        for shared in (0.0, 0.5, 0.9):
            pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
            both = int(shared * size)
            a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:both], pool[size : 2 * size - both]]))
            regs = minhash.registers(np.concatenate([a, b]), np.array([0, size, 2 * size]))
            exact = both / (2 * size - both)
            found = minhash.estimated_similarity(regs[0], regs[1:], size, np.array([size]))[0]
            assert abs(found - exact) < 0.16, (size, shared, found)


def test_minhash_of_missing_repeated_and_no_ids(spark):
    rows = docs(spark, [(None, "a b c d"), (None, "a b c d"), (5, "a b c d"), (5, None), (3, "a b c d")])
    got = Counter(tuple(r) for r in minhash.near_duplicate_groups(rows, 3, 85).collect())
    assert got == Counter({(None, 2, None, True): 2, (5, 2, 3, False): 1, (5, 0, 5, True): 1, (3, 2, 3, True): 1})
    assert minhash.near_duplicate_groups(rows.limit(0)).collect() == []


# --- clusters -------------------------------------------------------------------


def expected_clusters(rows, k, rounds, seed):
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [list(v) for _, v in first]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    place = lambda v: min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c))
    for _ in range(rounds):
        found = [place(v) for _, v in rows]
        for c in range(len(centroids)):
            own = [v for (_, v), f in zip(rows, found) if f == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, place(v), away(v, centroids[place(v)])) for i, v in rows]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return Counter((i, c, d, inertia[c], sum(inertia.values()), name(c)) for i, c, d in found)


@pytest.mark.parametrize("size, spread", [(64, 3), (8, 1), (64, 10**6)])
def test_clusters_equal_brute_force(spark, size, spread):
    rng = np.random.default_rng(size + spread)
    rows = [(i, rng.integers(-spread, spread + 1, size).tolist()) for i in range(120)]
    rows += [(500, rows[0][1]), (7, rows[7][1])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, vector array<long>, cluster long")
    assert Counter(map(tuple, clustering.cluster_vectors(vectors, 16, 3, 1).collect())) == expected_clusters(rows, 16, 3, 1)


def test_clusters_of_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (None, [5, 5]), (3, [1, 2])], "vec_id long, vector array<long>")
    assert sorted(r.distance for r in clustering.cluster_vectors(vectors).collect()) == [0, 0, 0]
    assert clustering.cluster_vectors(vectors.limit(0)).collect() == []


# --- the jobs over a folder of tables ---------------------------------------------


def test_jobs_return_one_row_for_each_of_the_table(spark, odd):
    documents, embeddings = (queries.table(spark, odd, name) for name in ("documents", "embeddings"))
    whole = embeddings.filter("size(embedding) = 64 and forall(embedding, x -> x is not null and x - x = 0)")
    assert queries.vector_clusters(spark, odd).count() == whole.count() > 0
    texts = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    drawn = queries.benchmark_like_documents(spark, odd)
    bench = [r.text for r in queries.table(spark, odd, "benchmark").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in drawn.collect()} == expected_draw(texts, bench, 25, 20)
    grouped = queries.near_copies(spark, odd).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in grouped} == expected_groups(texts, 85)
