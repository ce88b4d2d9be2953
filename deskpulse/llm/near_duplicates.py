"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.text import hash_words, map_batches, may_be_among, stored, texts_of

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
BLOCK_NODES = 512
BLOCK_SHINGLES = 1 << 21
# A pair at the least similarity shares 96 of 128 coordinates on average; fewer than 72 is 5 deviations below.
MIN_SHARED = 72

_MULTIPLIERS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(16)], dtype=np.uint64)
_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = (shingles ^ (shingles >> np.uint64(32))) * _MULTIPLIERS[i] + hashes[i : i + count]
    return np.unique(shingles)


def _permute(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    values ^= values >> np.uint32(15)
    values *= np.uint32(first)
    values ^= values >> np.uint32(13)
    values *= np.uint32(second)
    return values


def circulant_signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates from two permutations of the 32-bit numbers.

    The first permutation scatters the shingles. Coordinate k is their least
    value under the second permutation, circularly shifted by k.
    """
    scattered = _permute((shingles >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), 4096):
        shifted = scattered[start : start + 4096, None] + _SHIFTS
        np.minimum(least, _permute(shifted, 0x2C1B3C6D, 0x297A2D39).min(axis=0), out=least)
    return least


def signatures(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, node (a hash of its set), bands and a short sketch."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, nodes, bands, sketches = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None)
                bands.append(None)
                sketches.append(None)
                continue
            nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            coordinates = circulant_signature(shingles)
            rows = coordinates.reshape(-1, BAND_ROWS)
            bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) >> 1 for i, row in enumerate(rows)])
            sketches.append((coordinates & 0xFF).astype(np.uint8).tobytes())
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "text_hash", "n_shingles", "node", "bands", "sketch"],
        )

    schema = "doc_id long, text_hash long, n_shingles long, node binary, bands array<long>, sketch binary"
    return map_batches(texts_of(docs), sign, schema)


def shared_bands(nodes: DataFrame) -> DataFrame:
    """The (band, node) rows of bands that at least two different nodes have."""
    rows = nodes.select(F.explode("bands").alias("band"), "node")
    several = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(several.select("band"), "band", "left_semi")


def with_roots(components: DataFrame) -> DataFrame:
    """Add the least vertex of each component to its nodes."""
    return components.unionByName(components.select(F.col("root").alias("node"), "root").distinct())


def cluster_texts(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """One text of each node in ``clusters``: (root, node, sketch, text).

    Few texts are in clusters; the others are left out before any shuffle.
    """
    is_in_cluster = may_be_among(clusters)
    texts = texts_of(docs).select("text_hash", "text").where(is_in_cluster("text_hash")).dropDuplicates(["text_hash"])
    return clusters.join(texts, "text_hash").select("root", "node", "sketch", "text")


class Groups:
    """Groups of rows that merge as links are found; keeps only links that merge two of them."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def link(self, one: int, other: int) -> None:
        if self.of[one] != self.of[other]:
            self.links.append((one, other))
            self.of[self.of == self.of[other]] = self.of[one]


def _link_blocks(rows: pa.RecordBatch, sketches: np.ndarray, confirm: bool) -> list[tuple[int, int]]:
    """Link the nodes of two blocks, or of one, by their sketches or their full sets."""
    groups, blocks = Groups(rows.num_rows), rows.column("block").to_numpy()
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    sets = [shingle_set(text.as_py()) for text in rows.column("text")] if confirm else []
    right = np.flatnonzero(blocks == high)
    for i in np.flatnonzero(blocks == low):
        others = right[right > i] if low == high else right
        others = others[groups.of[others] != groups.of[i]]
        if not len(others):
            continue
        shared = (sketches[others] == sketches[i]).sum(axis=1)
        for k in others[np.argsort(-shared, kind="stable")][: np.count_nonzero(shared >= MIN_SHARED)]:
            if groups.of[i] != groups.of[k] and (not confirm or similar(sets[i], sets[k])):
                groups.link(i, k)
    return groups.links


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows with the same keys together, from batches that are sorted by them."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        changed = np.zeros(max(0, batch.num_rows - 1), bool)
        for key in keys:
            column = batch.column(key)
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(starts, starts[1:], strict=False):
            yield batch.slice(start, end - start)
        held = batch.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two full sets have the least similarity."""
    if 100 * min(len(one), len(other)) < MIN_PERCENT * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= MIN_PERCENT * (len(one) + len(other) - common)


def link_within(rows: DataFrame, key: str, blocks: DataFrame, confirm: bool) -> DataFrame:
    """Links (u, v) that connect all similar nodes with the same ``key``.

    ``blocks`` has the number of blocks of each key. Every pair of blocks is a task
    of its own, and each returns fewer links than it has nodes, never all pairs.
    """
    count = F.col("blocks").cast("int")
    placed = rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("node"), count).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    keys = [key, "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u: list[bytes] = []
        v: list[bytes] = []
        for rows in _sorted_groups(batches, keys):
            if rows.num_rows > 1:
                sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
                for i, k in _link_blocks(rows, sketches, confirm):
                    u.append(rows.column("node")[i].as_py())
                    v.append(rows.column("node")[k].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(u, pa.binary()), pa.array(v, pa.binary())], names=["u", "v"])

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "u binary, v binary")


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.75.

    1. Circulant MinHash signs each document; equal sets become one node.
    2. Nodes that share one of 32 bands of 4 coordinates and most of their sketches form
       loose clusters. A pair at 0.75 is missed with a probability of 6 in a million.
    3. Within each cluster, links are confirmed on the full sets until no further link
       could join two groups.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links), kept (doc_id = component_id), text_hash and
    root, which tells groups apart even where ids are missing or repeated. A null
    text or one without words has no shingles and no root and is linked with nothing.
    Repeated rows share a component; a row without doc_id takes part but never names one.
    Other columns are ignored, and an empty table gives no rows.
    """
    signed = stored(signatures(docs), "signatures")
    nodes = stored(
        signed.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("text_hash").alias("text_hash"),
            *[F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")],
        ),
        "nodes",
    )
    bands = stored(shared_bands(nodes).join(nodes.select("node", "sketch"), "node"), "bands")
    in_blocks = bands.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    clusters = connected_components(link_within(bands, "band", in_blocks, confirm=False))
    clusters = stored(with_roots(clusters).join(nodes, "node").drop("bands", "doc_id"), "clusters")
    in_blocks = clusters.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    roots = connected_components(link_within(cluster_texts(docs, clusters), "root", in_blocks, confirm=True))
    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = named.join(least, "root").select("node", "root", "component_id")
    return signed.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.expr("doc_id <=> coalesce(component_id, doc_id)").alias("kept"),
        "text_hash",
        "root",
    )
