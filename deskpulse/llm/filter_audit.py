"""How text filters interact: what each removes, at every place of every order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
FIELD_BYTES = 8


def failures(text: str | None) -> int:
    """The filters that a text fails by itself, as bits in the order of ``FILTERS``.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are capitals A-Z. D: holds a sign of ``#$%&*|``. Words end at ASCII white space.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)) << 2
        | (len(data) != len(data.translate(None, SIGNS))) << 3
    )


@lru_cache(maxsize=None)
def packed_outcomes(failed: int, good: bool, toxic: bool) -> int:
    """What happens to a document at each step of each order, as one big integer.

    The integer has a field of 64 bits for each order, step and outcome. Sums of such
    integers count documents in all fields at once, and no field overflows into the next
    below 2**64 documents.
    """
    fields = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), np.uint64)
    for row, order in enumerate(ORDERS):
        inside = True
        for step, name in enumerate(order):
            fails = bool(failed >> FILTERS.index(name) & 1)
            removed = inside and fails
            redundant = fails and not inside
            inside = inside and not fails
            only = failed == 1 << FILTERS.index(name)
            fields[row, step] = (inside, removed, redundant, only, removed and good, removed and toxic)
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, by order, step and outcome."""
    shape = (len(ORDERS), len(FILTERS), len(OUTCOMES))
    return np.frombuffer(total.to_bytes(FIELD_BYTES * int(np.prod(shape)), "little"), "<i8").reshape(shape)


def failed_filters(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, part, the digest of its text, and the filters it fails by itself."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            digests = [hashlib.blake2b((text or "").encode(), digest_size=16).digest() for text in texts]
            failed = [failures(text) for text in texts]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(failed, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "digest", "failed"])

    part = F.coalesce(docs["source"].cast("string"), F.lit("")).alias("part")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), part, docs["text"])
    return rows.mapInArrow(measure, "doc_id long, part string, digest binary, failed int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what five filters remove from each part of a corpus, in all 120 orders.

    Four filters judge a text by itself (see ``failures``); E removes a text that a
    document with a smaller id has too, in any part. Parts are the values of ``source``;
    null and empty ones are one part.

    Returns one row per part, filter_order and step, zeros included, with numbers of
    documents: kept (after the step), removed (by it), redundant (fail its filter but were
    removed before), unique_fails (fail its filter only), good_lost and toxic_lost (removed
    by it, with the label quality or toxic of 1), and shapley (removed by its filter, at any
    step, summed over all orders).

    A null text counts as empty. Documents without an id have no smaller one and are no one's
    smaller one; of repeated rows none is a repeat of the other. A label counts if any row of
    ``labels`` has it. An empty table gives no rows, and other columns are ignored.
    """
    rows = stored(failed_filters(docs), "failed-filters")
    first = rows.where("doc_id IS NOT NULL").groupBy(F.col("digest").alias("same_text")).agg(F.min("doc_id").alias("first_id"))
    # joined by text and id, so that no text, however often it occurs, gathers in one task
    is_first = (F.col("digest") == F.col("same_text")) & (F.col("doc_id") == F.col("first_id"))
    repeats = F.when(F.col("first_id").isNull() & F.col("doc_id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    marked = rows.join(first, is_first, "left").withColumn("failed", F.col("failed").bitwiseOR(repeats))

    known = labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy(F.col("doc_id").cast("long").alias("labelled_id"))
    known = known.agg(F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    # documents without an id are spread by their text
    of_labelled = (F.coalesce("doc_id", F.xxhash64("digest")) == F.col("labelled_id")) & F.col("doc_id").isNotNull()
    good, toxic = (F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic"))
    alike = marked.join(known, of_labelled, "left").select("part", "failed", good, toxic).groupBy("part", "failed", "good", "toxic")

    def sum_part(rows: pa.Table) -> pa.Table:
        total = sum(row["n"] * packed_outcomes(row["failed"], row["good"], row["toxic"]) for row in rows.to_pylist())
        counts = unpack(total)
        removed = counts[:, :, OUTCOMES.index("removed")]
        names = np.array([[*order] for order in ORDERS])
        shapley = np.zeros(names.shape, np.int64)
        for name in FILTERS:
            shapley[names == name] = removed[names == name].sum()
        size = len(ORDERS) * len(FILTERS)
        columns = {
            "part": pa.array([rows.column("part")[0].as_py()] * size, pa.string()),
            "filter_order": pa.array(np.repeat(ORDERS, len(FILTERS)).tolist(), pa.string()),
            "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)), pa.int32()),
        }
        columns |= {name: pa.array(counts[:, :, i].ravel()) for i, name in enumerate(OUTCOMES)}
        return pa.table(columns | {"shapley": pa.array(shapley.ravel())})

    schema = ", ".join(["part string, filter_order string, step int", *[f"{name} long" for name in (*OUTCOMES, "shapley")]])
    # equal documents were counted together, so a part has at most 128 rows here
    return alike.agg(F.count("*").alias("n")).groupBy("part").applyInArrow(sum_part, schema)
