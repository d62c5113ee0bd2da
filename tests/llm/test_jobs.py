"""The jobs over a folder of tables, each against a plain computation of what it promises."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sheetpulse.llm import queries, secrets

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return queries.table(spark, odd, "documents").collect()


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def by_id(rows):
    rows = rows.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_languages(spark, odd, documents):
    found = by_id(queries.document_languages(spark, odd))
    known = {d.lang for d in documents if d.lang is not None} | {"und"}
    assert found.keys() == {d.doc_id for d in documents}
    for d in documents:
        row, letters = found[d.doc_id], any(map(str.isalpha, d.text or ""))
        assert row.held_out == (fold(d.doc_id, 3) == 1) and row.lang_pred in known and 0 <= row.score <= 1
        assert (row.lang_pred != "und") == letters


def test_nearest_vectors(spark, odd):
    rows = queries.table(spark, odd, "embeddings").collect()
    whole = [(r.vec_id, np.floor(np.array(r.embedding, float) * 64).astype(int)) for r in rows
             if r.embedding is not None and None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()]
    got = defaultdict(list)
    for r in queries.nearest_vectors(spark, odd).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    for query, vector in whole:
        if query % 20 == 0:
            others = sorted((-int(vector @ v), i) for i, v in whole if i != query and len(v) == len(vector))
            assert got.pop(query, []) == others[:20]
    assert not got


def test_token_ids(spark, odd, documents):
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    found = by_id(queries.token_ids(spark, odd))
    for d in sorted(documents, key=lambda d: d.doc_id):
        ids = np.array(plain.encode(d.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(found[d.doc_id])[:4] == (d.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_page_archives(spark, odd):
    pages = queries.table(spark, odd, "pages").collect()
    digest = lambda p: base64.b32encode(hashlib.sha1((p.html or "").encode()).digest()).decode()
    newest = {}
    for p in pages:
        newest[digest(p)] = max(p.page_id, newest.get(digest(p), p.page_id))
    want = Counter()
    for p in pages:
        first = newest[digest(p)]
        want[p.page_id, len((p.html or "").encode()), digest(p), "response" if first == p.page_id else "revisit", None if first == p.page_id else first] += 1
    assert Counter(tuple(r)[:5] for r in queries.page_archives(spark, odd).collect()) == want


def test_secret_spans(spark, odd, documents):
    found = by_id(queries.secret_spans(spark, odd))
    for d in documents:
        spans = sorted(
            (m.start(), place, rule.kind, m.end())
            for place, rule in enumerate(secrets.BASE_RULES) for m in re.finditer(rule.pattern, d.text or "") if len(m[rule.group]) >= rule.least
        )
        text = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        kinds = Counter(kind for _, _, kind, _ in spans)
        row = found[d.doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_mixed_sources(spark, odd, documents):
    found = by_id(queries.mixed_sources(spark, odd))
    size, taken, source = Counter(), Counter(), {d.doc_id: d.source for d in documents}
    for d in documents:
        row = found[d.doc_id]
        assert row.size == len(SPACED.findall(d.text or "")) and 0 <= row.taken <= 2 * row.size
        size[d.source] += row.size
        taken[d.source] += row.taken
    # Shares are dealt by weight until no source has more than twice its size.
    ranked = sorted(size, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(ranked)}, {}, 1.5 * size.total()
    while True:
        rest = [s for s in ranked if s not in target]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        full = [s for s in rest if share[s] > 2 * size[s]]
        target |= {s: 2 * size[s] for s in full} if full else share
        if not full:
            break
        left -= sum(2 * size[s] for s in full)
    assert all(row.target == pytest.approx(target[source[i]]) and row.source_size == size[source[i]] for i, row in found.items())
    assert all(abs(taken[s] - target[s]) <= 32 for s in size)


def test_scores_of_every_document(spark, odd, documents):
    toxic, likely = by_id(queries.document_toxicity(spark, odd)), by_id(queries.text_probabilities(spark, odd))
    assert toxic.keys() == likely.keys() == {d.doc_id for d in documents}
    for i, row in toxic.items():
        assert row.held_out == (fold(i, 5) == 0) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    training = sum(len(SPACED.findall(d.text or "")) + 1 for d in documents if fold(d.doc_id, 10))
    for d in documents:
        row = likely[d.doc_id]
        assert row.held_out == (fold(d.doc_id, 10) == 0) and row.train_tokens == training and row.score < 0
        assert row.n_tokens == len(SPACED.findall(d.text or "")) + 1 >= row.n_known
