"""Text helpers shared by the corpus operators: words, stable hashes, Arrow mapping, stored steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.sources.warehouse import shared_dir

REMEMBERED_WORDS = 50_000
# Size of the map that spares most texts a shuffle: 8 MB, whatever the number of documents.
FILTER_BITS = 1 << 26


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    This cuts the lineage: an executor lost later costs only the tasks that
    ran on it, not the steps before.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame) -> DataFrame:
    """The columns that text operators read: doc_id, text and text_hash, which tells rows with the same id apart."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], F.xxhash64(docs["text"]).alias("text_hash"))


def may_be_among(chosen: DataFrame) -> Callable[[str], Column]:
    """A test of text hashes: true for all those in ``chosen`` and, the more these are, for some others.

    The chosen hashes set bits of a map of fixed size, which is broadcast. Rows that fail the
    test need not be shuffled to find out that they are not chosen; the others still have to be
    joined. Spark must not move that join before the test, so the test counts as nondeterministic.
    """
    slot = F.pmod("text_hash", F.lit(FILTER_BITS)) + 1
    parts = chosen.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = parts.where("part IS NOT NULL").toArrow()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    shared = chosen.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def is_set(hashes: pa.Array) -> pa.Array:
        slots = np.mod(hashes.to_numpy(zero_copy_only=False), FILTER_BITS)
        return pa.array((shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1)

    return is_set.asNondeterministic()


def map_batches(df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``transform`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield transform(batch)

    return df.mapInArrow(run, schema)


class WordHashes(dict):
    """64-bit hashes of words, remembered while a worker lives and started anew when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Stable 64-bit hashes of ``words``, the same on every machine."""
    return np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


def code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_ngrams(characters: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A bucket from 0 to 2**bits - 1 for each run of ``size`` characters."""
    count = max(0, len(characters) - size + 1)
    mixed = np.full(count, size, np.uint32)
    for i in range(size):
        mixed = (mixed ^ characters[i : i + count]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - bits)
