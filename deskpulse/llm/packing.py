"""Pack tokenized documents into fixed windows by least-squares matching of lengths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from deskpulse.llm.tokens import encoder

END_OF_DOCUMENT = 0
GROUP_TOKENS = 1 << 24
OUTPUT_ROWS = 4096
ITERATIONS = 80

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def combinations(window: int) -> np.ndarray:
    """All pairs and triples of lengths that fill ``window`` exactly; a pair has a third length of 0."""
    first, second = np.meshgrid(np.arange(window // 3 + 1), np.arange(1, window // 2 + 1), indexing="ij")
    third = window - first - second
    fits = (first <= second) & (second <= third)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def repeat_counts(histogram: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts x that minimise the squared distance between A x and ``histogram``.

    A has one column for each pattern, counting its lengths. Multiplicative
    updates keep every count non-negative and lower the distance each time.
    """
    window = len(histogram) - 1
    target = histogram.astype(float)
    target[0] = 0
    counts = np.ones(len(patterns))
    wanted = target[patterns].sum(axis=1)
    for _ in range(ITERATIONS):
        used = np.bincount(patterns.ravel(), weights=np.repeat(counts, 3), minlength=window + 1)
        used[0] = 0
        counts *= wanted / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return counts


def match_lengths(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Group pieces shorter than ``window`` into sequences; returns groups of positions and what is left.

    The rounded least-squares solution is packed first, then the residual
    greedily, longest piece first with the longest that still fits. A greedy
    sequence is kept if at most 1/128 of it stays empty; the pieces of others
    are left over.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for position, length in enumerate(lengths.tolist()):
        waiting[length].append(position)
    histogram = np.bincount(lengths, minlength=window + 1)
    present = histogram > 0
    present[0] = True
    patterns = combinations(window)
    patterns = patterns[present[patterns].all(axis=1)]
    groups: list[list[int]] = []
    if len(patterns):
        counts = repeat_counts(histogram, patterns)
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 0.01:
                break
            parts = [length for length in patterns[k].tolist() if length]
            for _ in range(max(1, round(counts[k]))):
                if any(len(waiting[length]) < parts.count(length) for length in parts):
                    break
                groups.append([waiting[length].pop() for length in parts])
    left: list[int] = []
    order = sorted(length for length, positions in waiting.items() if positions)
    while order:
        gap, group = window, []
        while order and gap >= order[0]:
            k = int(np.searchsorted(order, gap, side="right")) - 1
            length = order[k]
            group.append(waiting[length].pop())
            gap -= length
            if not waiting[length]:
                order.pop(k)
        if gap <= window // 128:
            groups.append(group)
        else:
            left += group
    return groups, left


def binary_parts(length: int) -> Iterator[tuple[int, int]]:
    """Cut ``length`` into powers of two, largest first: (start, size) of each."""
    start = 0
    for bit in reversed(range(length.bit_length())):
        if length >> bit & 1:
            yield start, 1 << bit
            start += 1 << bit


def fill_with_parts(parts: list[tuple[int, int, int]], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, size) parts whose sizes are powers of two.

    Taken from large to small they fill each window exactly; the parts of the
    last, unfilled one become sequences of their own, which need no padding.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    current, filled = [], 0
    for part in sorted(parts, key=lambda part: -part[2]):
        current.append(part)
        filled += part[2]
        if filled == window:
            sequences.append(current)
            current, filled = [], 0
    return sequences + [[part] for part in current]


def _pack_group(tails: list[tuple[int | None, int, np.ndarray, int]], window: int) -> Iterator[list[tuple]]:
    """Sequences made of the documents' last pieces (doc_id, start, ids, doc_tokens)."""
    groups, left = match_lengths(np.array([len(tail[2]) for tail in tails]), window)
    for group in groups:
        yield [tails[position] for position in group]
    parts = [(position, *part) for position in left for part in binary_parts(len(tails[position][2]))]
    for sequence in fill_with_parts(parts, window):
        yield [
            (tails[k][0], tails[k][1] + start, tails[k][2][start : start + size], tails[k][3])
            for k, start, size in sequence
        ]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 1024, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Tokenize every document and pack all tokens into sequences of at most ``window`` tokens.

    A document is its token ids and an end token (0). Its full windows become
    sequences at once. The last pieces of about ``group_tokens`` tokens of
    documents are matched together: pairs and triples of lengths that fill the
    window are repeated as often as a non-negative least-squares fit to the
    length histogram says, and the residual is packed greedily. Pieces that
    would leave a gap are cut into powers of two, which always fill up.

    Each task packs the documents it reads, so nothing is shuffled and memory
    is bounded by ``group_tokens`` and one document. Returns one row per piece:
    doc_id, start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset. A sequence shorter than
    ``window`` is padded by the reader unless its length is a power of two.

    A null or empty text is the end token alone; repeated rows are packed each;
    an empty table gives no rows; other columns are ignored.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("window must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).ids
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        tails: list[tuple[int | None, int, np.ndarray, int]] = []
        tokens = 0

        def add(sequence: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc_id, start, ids, doc_tokens in sequence:
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, next_id, offset))
                offset += len(ids)
            next_id += 1

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            while len(rows) >= least:
                part, rows[:OUTPUT_ROWS] = rows[:OUTPUT_ROWS], []
                columns = zip(*part, strict=True)
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = [column.split()[0] for column in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=names
                )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py()), np.uint32(END_OF_DOCUMENT))
                full = len(ids) // window * window
                for start in range(0, full, window):
                    add([(doc_id, start, ids[start : start + window], len(ids))])
                if full < len(ids):
                    tails.append((doc_id, full, ids[full:].copy(), len(ids)))
                    tokens += len(ids) - full
                if tokens >= group_tokens:
                    for sequence in _pack_group(tails, window):
                        add(sequence)
                    tails, tokens = [], 0
                yield from ready(OUTPUT_ROWS)
        if tails:
            for sequence in _pack_group(tails, window):
                add(sequence)
        yield from ready(1)

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(run, PIECES)
