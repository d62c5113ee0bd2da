"""Tokenized documents as length-delimited binary records with an offset index.

A folder holds shards (``records/part-*``) in ascending order of doc_id and an
index (``index``, Parquet). Each record of a shard is, in little-endian order:

    8 bytes   length n of the data
    4 bytes   masked CRC-32 of those 8 bytes
    n bytes   data: doc_id (signed 64-bit), bytes per id (unsigned 8-bit: 2 for
              vocabularies of up to 65,536 ids, else 4), then the token ids
    4 bytes   masked CRC-32 of the data
    1 byte    line feed

The closing line feed lets Spark's own text writer make the shards, with its
commit protocol, in any file system that Spark can write to. The index gives
every document's shard, offset and length, so a training job can read records
in shuffled order, and the number of ids in all documents before it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetpulse.llm.text_arrays import slices

HEAD = struct.Struct("<QI")
PREFIX = "<qB"
#: Documents per shard, so that one task holds a shard easily.
SHARD_DOCS = 3_000
#: Text chunks whose ids a worker remembers.
CACHED_CHUNKS = 1_000_000

_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
# White space with the word after it. The tokenizer never joins a word with the space that
# follows it, nor letters with the marks that follow them, so "word" and "word." share a chunk.
_CHUNK = re.compile(f"[{_SPACE}]*[A-Za-zÀ-ÖØ-öø-ÿ]++(?!\\w)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
#: What byte-level vocabularies write for a space.
SPACE_MARK = "Ġ"


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data)), b"\n"))


def token_ids(data: bytes) -> np.ndarray:
    """The ids in a record's data, as unsigned 32-bit integers."""
    return np.frombuffer(data, f"<u{data[8]}", offset=9).astype("<u4")


def unframe(shard: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, data) of each record; damaged records raise ValueError."""
    at = 0
    while at < len(shard):
        if at + HEAD.size > len(shard):
            raise ValueError(f"record at {at} is cut off")
        length, check = HEAD.unpack_from(shard, at)
        if check != masked_crc(shard[at : at + 8]):
            raise ValueError(f"record at {at} has a damaged length")
        data = shard[at + HEAD.size : at + HEAD.size + length]
        end = shard[at + HEAD.size + length : at + HEAD.size + length + 5]
        if end != struct.pack("<I", masked_crc(data)) + b"\n":
            raise ValueError(f"record at {at} is damaged")
        yield at, data
        at += HEAD.size + length + 5


class Encoder:
    """Encodes texts with a tokenizers file, remembering the ids of frequent chunks.

    Only for byte-level vocabularies, which split texts before white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile(f"({'|'.join(map(re.escape, sorted(special, reverse=True)))})") if special else None
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE_MARK)]] = True
        # Chunks used lately, and those used before them; the latter are forgotten first.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        """The text in chunks that are encoded each for itself; tokens that the vocabulary adds as a whole are chunks of their own."""
        if not self.special or not self.special.search(text):
            return _CHUNK.findall(text)
        parts = self.special.split(text)
        return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else _CHUNK.findall(part))]

    def _each(self, chunks: list[str]) -> Iterator[bytes]:
        """The ids of each chunk, encoded for itself."""
        for found in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False):
            yield np.array(found.ids, f"<u{self.width}").tobytes()

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word with the space before it, encoded as one text, which takes less time.

        Only a word's first token begins with a space, so it tells where the word's ids begin.
        """
        text = "".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.width}")
        first = np.flatnonzero(self.opens_word[ids])
        if len(first) != len(words) or self.special and self.special.search(text):
            return self._each(words)
        data, at = ids.tobytes(), [*(first * self.width).tolist(), ids.nbytes]
        return (data[a:b] for a, b in zip(at, at[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned integers of ``width`` bytes."""
        out = []
        for a, b in slices(texts):
            chunks = [self.chunks(t or "") for t in texts[a:b]]
            if len(self.known) > CACHED_CHUNKS // 2:
                self.older, self.known = self.known, {}
            words, others = [], []
            for chunk in set().union(*chunks).difference(self.known):
                if (ids := self.older.get(chunk)) is None:
                    (words if _WORD.fullmatch(chunk) else others).append(chunk)
                else:
                    self.known[chunk] = ids
            for new, ids_of in ((words, self._words), (others, self._each)):
                for i in range(0, len(new), 1_000):
                    self.known.update(zip(new[i : i + 1_000], ids_of(new[i : i + 1_000])))
            out += [b"".join(map(self.known.__getitem__, text)) for text in chunks]
        return out


#: Stands in a record for a missing doc_id.
NO_ID = -(2**63)


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every document and write shards and index under ``folder``, which must not exist yet.

    ``docs`` needs doc_id and text; other columns are left out. ``tokenizer``
    is a byte-level tokenizers file present on every machine. ``end_id`` closes
    each document, so null and empty texts hold that id alone. Rows without a
    doc_id come first and have none in the index either; repeated rows give
    repeated records. An empty table gives an empty index.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        end = end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            ids = encoder.encode(batch["text"].tolist())
            yield pd.DataFrame({"record": [frame(struct.pack(PREFIX, d, encoder.width) + i + end)[:-1] for d, i in zip(batch["doc_id"], ids)]})

    shards = -(-docs.count() // SHARD_DOCS) or 1
    (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(records, "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", "\n").text(f"{folder}/records")
    )
    _index(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every record, read from the shards: shard, first_id (the shard's smallest doc_id), offset and length of the data, start_in_shard, doc_id, n_tokens, ids (32-bit)."""

    kinds = "shard string, first_id long, offset long, length long, start_in_shard long, doc_id long, n_tokens long, ids binary"
    columns = [c.split()[0] for c in kinds.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                first_id, start, rows = None, 0, []
                for offset, data in unframe(content):
                    doc_id, ids = struct.unpack_from(PREFIX, data)[0], token_ids(data)
                    first_id = doc_id if first_id is None else first_id
                    rows.append((path.rsplit("/", 1)[-1], first_id, offset, len(data), start, doc_id, len(ids), ids.tobytes()))
                    start += len(ids)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    shards = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return shards.select("path", "content").mapInPandas(parse, kinds).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _index(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_shards(spark, folder).select(
        "shard", "first_id", "offset", "length", "start_in_shard", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    rows = rows.checkpoint()
    shards = rows.groupBy("shard", "first_id").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("first_id", "shard")) - F.col("ids")
    return rows.join(shards.select("shard", before.alias("before")), "shard").select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32",
        "shard", "offset", "length",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start, n_tokens, ids_crc32, shard, offset, and length of the data."""
    return spark.read.parquet(f"{folder}/index")
