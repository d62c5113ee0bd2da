"""Mixing document sources to target weights.

Targets are turned into whole blocks of equal size by Sainte-Laguë
apportionment: each next block goes to the source with the highest quotient
target / (2 * blocks so far + 1). Every source's documents are put in a seeded
random order and cut into blocks; the source contributes its quota of blocks
from the front, starting over when it runs out. Before that, the quota is split
into whole blocks for each output shard, so every shard holds the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.llm.rows import numbered
from sheetpulse.sources.state import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words (runs without ASCII white space) of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Column, total_share: float, max_epochs: int) -> DataFrame:
    """Per source its size and target.

    ``sizes`` holds one row per source (source, source_size); ``weights`` is
    evaluated over it with ``source_rank``, the source's place by code point
    from 0, nulls last. The targets share ``total_share`` of all sizes by
    weight, but none exceeds ``max_epochs`` times its source; what a full source
    leaves is shared again by weight. With sources ordered by cap / weight, the
    first k are full, and k is the first place where the share per weight of
    the others stays below their own ratio.
    """
    everything = Window.partitionBy()
    order = everything.orderBy("ratio", "source_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sizes.withColumn("source_rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weights.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
    )
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_rank", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.col("level"))))
        .select("source", "source_rank", "source_size", "target")
    )


def block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Adds ``quota``, the source's number of blocks, by Sainte-Laguë apportionment.

    The seats are all targets together in blocks, rounded, and at least one per
    source. Every source first gets the seats that it wins under any outcome
    (its share of half a seat per source fewer, rounded), and only the few
    open seats are dealt out by quotient, so the work doesn't grow with the
    number of blocks.
    """
    everything = Window.partitionBy()
    shares = (
        targets.withColumn("all_targets", F.sum("target").over(everything))
        .withColumn("sources", F.count(F.lit(1)).over(everything))
        .withColumn("seats", F.greatest(F.round(F.col("all_targets") / block_words), F.col("sources")).cast("long"))
        .withColumn("share", F.when(F.col("all_targets") > 0, F.col("target") / F.col("all_targets")).otherwise(F.lit(0.0)))
        .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("share") * (F.col("seats") - F.col("sources") / 2) - 0.5)).cast("long"))
        .withColumn("most", F.ceil(F.col("share") * (F.col("seats") + F.col("sources") / 2) + 0.5).cast("long"))
        .withColumn("open_seats", F.col("seats") - F.sum("sure").over(everything))
    )
    won = (
        shares.filter("target > 0 and most > sure")
        .withColumn("seat", F.explode(F.sequence("sure", F.col("most") - 1)))
        .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1))
        .withColumn("place", F.row_number().over(everything.orderBy(F.col("quotient").desc(), "source_rank")))
        .filter("place <= open_seats")
        .groupBy("source_rank").agg(F.count(F.lit(1)).alias("won"))
    )
    return shares.join(won, "source_rank", "left").select(
        *targets.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")
    )


def mix_sources(
    docs: DataFrame,
    weights: Column,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 16,
    shard_words: int = 1_000_000,
    seed: int = 7,
    row: str | None = None,
) -> DataFrame:
    """How many words of each document the mixture takes.

    ``docs`` needs doc_id, text and source; the result has doc_id, size,
    source_size, target and taken, and ``shards``, the output shard that each
    pass over the source puts the document in. ``weights`` may use source_rank (see
    source_targets). A document is taken whole once per full pass over its
    source; the last document of a quota may be taken in part. The order
    depends on the seed, id and size only, so reruns agree. If ``row`` names a
    column that tells the rows of ``docs`` apart, the result has it too.

    Null and empty texts have size 0 and take nothing; null sources form one
    source; repeated rows count as often as they occur; an empty table gives
    an empty result. No document is taken beyond ``max_epochs`` times.
    """
    checkpoint_root(docs.sparkSession)
    own = [row] if row else []
    slim = docs.select(*own, "doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    # Ranges of the random order small enough for one task, however large the source.
    words = slim.agg(F.sum("size")).first()[0] or 0
    ranges = max(1, words // 100_000)
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = slim.withColumn("order", order).withColumn("range", F.pmod(F.shiftright("order", 20), F.lit(ranges)))
    ranges_seen = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges_before = ranges_seen.select(
        "source", "range",
        (F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")).alias("words_before"),
    )
    targets = source_targets(ranges_seen.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, max_epochs)
    quotas = block_quotas(targets, block_words).withColumn(
        "quota_words", F.least(F.col("quota") * block_words, F.col("source_size") * max_epochs)
    )
    layout = ranges_before.alias("r").join(quotas.alias("q"), F.col("r.source").eqNullSafe(F.col("q.source"))).select(
        F.col("r.source").alias("from_source"), F.col("range").alias("from_range"), "words_before", "source_size", "target", "quota", "quota_words"
    )
    within = Window.partitionBy("source", "range").orderBy("order", "doc_id", *own).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("quota_words") / F.col("source_size"))).otherwise(F.lit(0))
    shards = max(1, round(words * total_share / shard_words))
    # Each shard has its quota of whole blocks from the source: those whose number lies within its share.
    block = lambda turn: F.floor((turn * F.col("source_size") + F.col("start")) / block_words)
    shard = lambda turn: (F.ceil((block(turn) + 1) * shards / F.col("quota")) - 1).cast("int")
    turns = F.filter(F.sequence(F.lit(0), F.col("passes")), lambda turn: turn * F.col("source_size") + F.col("start") < F.col("quota_words"))
    return (
        placed.withColumn("end_within", F.sum("size").over(within))
        .join(layout, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("range") == F.col("from_range")))
        .withColumn("start", F.col("words_before") + F.col("end_within") - F.col("size"))
        .withColumn("passes", passes.cast("long"))
        .withColumn("rest", F.col("quota_words") - F.col("passes") * F.col("source_size"))
        .select(
            *own, "doc_id", "size", "source_size", "target",
            (F.col("passes") * F.col("size") + F.least("size", F.greatest(F.lit(0), F.col("rest") - F.col("start")))).cast("long").alias("taken"),
            F.when(F.col("size") > 0, F.transform(turns, shard)).otherwise(F.array().cast("array<int>")).alias("shards"),
        )
    )


def repeat_taken(docs: DataFrame, weights: Column) -> DataFrame:
    """The rows of ``docs`` as their mixture takes them: one copy for each full pass; a part of half or more counts as whole.

    See mix_sources for the columns and weights. Every row is taken for
    itself, also if its id is null or occurs again.
    """
    rows = numbered(docs, "_row")
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(F.lit(1)).cast("int")
    chosen = mix_sources(rows, weights, row="_row").select("_row", copies.alias("_copies")).filter("_copies > 0")
    return rows.join(chosen, "_row").withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
