"""Find benchmark passages in documents by a prefix-filtered join with exact verification."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import stored, texts_of

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TO_SPACES = bytes(byte if byte in _WORD_BYTES else 0x20 for byte in range(256))

Window = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """Words of digits, lower-cased A-Z and all characters beyond ASCII; none for a null text."""
    return (text or "").encode().lower().translate(_TO_SPACES).split()


def item_windows(text: str | None, size: int = WINDOW_WORDS) -> Iterator[Window]:
    """Each run of ``size`` words of an item, or all its words if they are fewer."""
    words = words_of(text)
    for start in range(max(1, len(words) - size + 1) if words else 0):
        yield tuple(words[start : start + size])


def window_blocks(benchmark: DataFrame, size: int, most: int) -> Iterator[dict[Window, set[str]]]:
    """The items' distinct windows with their item ids, in blocks of at most ``most`` windows.

    Items arrive at the driver partition by partition, so a benchmark of any
    size needs the memory of one partition and one block.
    """
    block: dict[Window, set[str]] = defaultdict(set)
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        for window in item_windows(row["text"], size):
            if len(block) >= most and window not in block:
                yield dict(block)
                block = defaultdict(set)
            block[window].add(row["item_id"])
    if block:
        yield dict(block)


def word_rarity(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(filter(shared.value.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


def prefix_index(block: dict[Window, set[str]], counts: dict[bytes, int]) -> dict[bytes, list[tuple[int, list[bytes], set[str]]]]:
    """Windows by their rarest word, with its position in the window.

    A window that a document contains whole shares every word with it, so with
    words ordered by rarity a prefix of one word finds every containment.
    """
    index: dict[bytes, list[tuple[int, list[bytes], set[str]]]] = defaultdict(list)
    for window, items in block.items():
        place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        if counts.get(window[place], 0):
            index[window[place]].append((place, list(window), items))
    return dict(index)


def find_windows(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """The places (start, end) of all windows of ``index`` in ``words``, and the items they belong to."""
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    for position in [i for i, word in enumerate(words) if word in index]:
        for place, window, owners in index[words[position]]:
            start = position - place
            if start >= 0 and start + len(window) <= len(words) and words[start : start + len(window)] == window:
                spans.append((start, start + len(window)))
                items |= owners
    return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


def _mark(docs: DataFrame, index: dict, last: bool) -> DataFrame:
    """Add what one block of windows finds to each document's spans and items; keep texts unless ``last``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, all_spans, all_items = [], [], []
            for text, spans, items in zip(
                batch.column("text"), batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist(), strict=True
            ):
                words = words_of(text.as_py())
                new, owners = find_windows(words, shared.value)
                merged = merge_spans(new + [(span["start"], span["end"]) for span in spans])
                sizes.append(len(words))
                all_spans.append([{"start": start, "end": end} for start, end in merged])
                all_items.append(sorted({item for item in owners if item is not None} | set(items)))
            found = [pa.array(sizes, pa.int64()), pa.array(all_spans, _SPANS), pa.array(all_items, pa.list_(pa.string()))]
            kept = ["doc_id", "text_hash"] if last else ["doc_id", "text_hash", "text"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept] + found, names=[*kept, "n_words", "spans", "item_ids"]
            )

    return docs.mapInArrow(mark, ("doc_id long, text_hash long, " if last else "doc_id long, text_hash long, text string, ") + _FOUND)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is ``window_words`` consecutive words of an item, or all words of a
    shorter item. Returns one row per row of ``docs``: doc_id, text_hash, n_words, spans
    (word positions start to end, end excluded, merged), item_ids (sorted as
    strings). The benchmark is broadcast in blocks of at most ``block_windows``
    windows; documents are never shuffled, and each block after the first costs
    one more pass over them.

    A null text has no words; an item without id marks words but is not listed;
    repeated items count once and repeated documents each; other columns are ignored.
    """
    rows = texts_of(docs)
    found = rows.selectExpr(
        "*", "cast(array() AS array<struct<start:long,end:long>>) AS spans", "cast(array() AS array<string>) AS item_ids"
    )
    blocks = window_blocks(benchmark, window_words, block_windows)
    block: dict[Window, set[str]] | None = next(blocks, {})
    while block is not None:
        following = next(blocks, None)
        index = prefix_index(block, word_rarity(rows, {word for window in block for word in window}))
        found = _mark(found, index, last=following is None)
        if following is not None:
            found = stored(found, "marked")
        block = following
    return found


def drop_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`find_benchmark_passages` finds nothing; none is shuffled."""
    kept = docs
    for block in window_blocks(benchmark, window_words, block_windows):
        index = prefix_index(block, word_rarity(docs, {word for window in block for word in window}))
        kept = kept.where(~_holds_window(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return kept


def _holds_window(shared: Broadcast) -> Callable[[str], Column]:
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        return pa.array([bool(find_windows(words_of(text.as_py()), shared.value)[0]) for text in texts], pa.bool_())

    return holds


def items_digest(column: str) -> Column:
    """SHA-256 of the comma-joined item ids."""
    return F.sha2(F.concat_ws(",", F.col(column)), 256)
