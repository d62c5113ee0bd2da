"""Each operator over the tables of one folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpulse.llm import (
    archives, clustering, decontamination, language, language_model, minhash, mixing, nearest, resampling, secrets, similarity, token_records, toxicity,
)
from sheetpulse.sources.state import new_run_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(doc_id: Column, n: int) -> Column:
    """Splits documents into n folds by the checksum of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def source_weights() -> Column:
    """Weights of the sources by code point: 3, 1, 2, repeating."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_rank") % 3 + 1).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the rest."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    found = language.identify_languages(docs.select("doc_id", "text"), docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents: one row per contaminated document and passage, with its place and edits."""
    found = decontamination.passage_matches(
        table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark")
    )
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; ``held_out`` marks the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of one and a half times the corpus takes of each document; sources weigh 3, 1, 2 in turn."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"), source_weights())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in base],
        F.sha2(secrets.span_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return similarity.similar_groups(table(spark, tables_dir, "documents"), words=3, percent=90)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token records, written in order of doc_id and read back: where each begins, its length and checksum."""
    folder = new_run_root(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_records.write_records(table(spark, tables_dir, "documents"), folder, tokenizer)
    return token_records.read_index(spark, folder)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages as web archives: written, made seekable, and read back record by record."""
    folder = new_run_root(spark, "archives")
    archives.write_archives(table(spark, tables_dir, "pages"), f"{folder}/whole")
    archives.normalise(spark, f"{folder}/whole", f"{folder}/seekable")
    index = spark.read.parquet(f"{folder}/seekable/index")
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset", "length")


def whole_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors without null or non-finite components, in whole steps of 1/64."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return table(spark, tables_dir, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product, in steps of 1/64."""
    return nearest.top_products(whole_vectors(spark, tables_dir), "vec_id % 20 = 0")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of 64 components with its cluster among 16, in steps of 1/64."""
    return clustering.cluster_vectors(whole_vectors(spark, tables_dir).filter(F.size("vector") == 64), k=16, rounds=3, seed=1)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike, and which document of each to keep."""
    return minhash.near_duplicate_groups(table(spark, tables_dir, "documents"), words=3, percent=85)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark, and the order in which a quarter of them are drawn."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=25, seed=7)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine tenths of them; ``held_out`` marks the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scored = language_model.score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
