"""How the tokens of two vocabularies line up, over a whole corpus."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import stored
from deskpulse.llm.tokens import BYTE_LEVEL_PATTERN, byte_ranks, pieces

# Fewer pairs than this can each hold more than this fraction of all linked pairs, whatever the corpus.
FREQUENT_PAIRS = 1 << 20

# Where no piece has a space after another character, a long text can be cut before the space of a word.
WORD_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


class ByteTokens:
    """Byte-level tokens of a text with a space before it; strings of special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            ranks = byte_ranks(json.load(file))
        if ranks is None:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self._encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def ids(self, text: str) -> np.ndarray:
        return np.concatenate([self._encoding.encode_to_numpy(piece) for piece in pieces(" " + text)]).astype(np.int64)


class PieceTokens:
    """Sentence pieces of a text, before which the model itself puts a space."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self._model.get_piece_size())]
        self._divisible = not any(b" " in token.lstrip(b" ") for token in self.bytes)

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        if self._model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(i) or self._model.is_unknown(i):
            return b""
        return piece.replace("▁", " ").encode()

    def ids(self, text: str) -> np.ndarray:
        parts = [part[1:] for part in pieces(" " + text, boundary=WORD_BOUNDARY)] if self._divisible else [text]
        return np.concatenate([np.asarray(self._model.encode(part), np.int64) for part in parts])


class Aligner:
    """Lines up the tokens of two vocabularies, ``a`` and ``b``, by the bytes they stand for."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = ByteTokens(path_a), PieceTokens(path_b)
        self.lengths_a = np.array([len(token) for token in self.a.bytes], np.int64)
        self.lengths_b = np.array([len(token) for token in self.b.bytes], np.int64)
        # of several b ids with the same bytes the last one is a piece of its own, not a single byte
        same = {token: i for i, token in enumerate(self.b.bytes) if token}
        self.same = np.array([same.get(token, -1) for token in self.a.bytes], np.int64)
        # each id as written within a group and at the end of its side
        self._writing = [f"{i}{end}" for i in range(len(self.a.bytes)) for end in ",|"]
        self._writing += [f"{i}{end}" for i in range(len(self.b.bytes)) for end in ",;"]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both vocabularies, if the bytes of both are those of the text with a space before it."""
        if not text:
            return None
        whole = (" " + text).encode()
        a, b = self.a.ids(text), self.b.ids(text)
        if b"".join(map(self.a.bytes.__getitem__, a.tolist())) != whole:
            return None
        return (a, b) if b"".join(map(self.b.bytes.__getitem__, b.tolist())) == whole else None

    def groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[int, str]:
        """The number of groups and their description, such as ``a1,a2|b1;a3|b2,b3``."""
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        texts = np.concatenate([2 * a + (ends_a == common[group_a]), 2 * (b + len(self.a.bytes)) + (ends_b == common[group_b])])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        return len(common), "".join(map(self._writing.__getitem__, texts[order].tolist()))[:-1]

    def align(self, text: str | None) -> dict:
        """Counts of one text, the checksum of its groups, and its distinct linked pairs with their occurrences.

        Two tokens are linked where their bytes overlap. Every stretch between neighbouring
        ends of tokens, of either vocabulary, is the overlap of exactly one pair.
        """
        found = self.tokens(text)
        if found is None:
            none = np.empty(0, np.int64)
            return dict(n_a=0, n_b=0, n_groups=0, n_links=0, groups_sha256="", same=none, same_n=none, a=none, b=none, n=none)
        a, b = found
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        n_groups, described = self.groups(a, b, ends_a, ends_b)
        cuts = np.union1d(ends_a, ends_b)
        linked_a, linked_b = a[np.searchsorted(ends_a, cuts)], b[np.searchsorted(ends_b, cuts)]
        exact = self.same[linked_a] == linked_b
        same, same_n = np.unique(linked_a[exact], return_counts=True)
        pairs, n = np.unique(linked_a[~exact] * len(self.b.bytes) + linked_b[~exact], return_counts=True)
        return dict(
            n_a=len(a),
            n_b=len(b),
            n_groups=n_groups,
            n_links=len(cuts),
            groups_sha256=hashlib.sha256(described.encode()).hexdigest(),
            same=same,
            same_n=same_n,
            a=pairs // len(self.b.bytes),
            b=pairs % len(self.b.bytes),
            n=n,
        )


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per worker."""
    return Aligner(path_a, path_b)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
LISTS = ("same", "same_n", "a", "b", "n")


def _list(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A list column whose rows take the next ``lengths`` of ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each text: counts, groups_sha256, and its pairs.

    ``same`` has the a ids linked to the b id with the same bytes, (``a``, ``b``) the other
    pairs; ``same_n`` and ``n`` say how often each is linked in the text.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            found = [tool.align(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), *[pa.array([row[name] for row in found], pa.int64()) for name in COUNTS]]
            columns.append(pa.array([row["groups_sha256"] for row in found], pa.string()))
            for name in LISTS:
                lists = [row[name] for row in found]
                columns.append(_list(np.concatenate(lists), np.array([len(values) for values in lists])))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, "groups_sha256", *LISTS])

    schema = ["doc_id long", *[f"{name} long" for name in COUNTS], "groups_sha256 string", *[f"{name} array<int>" for name in LISTS]]
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(align, ", ".join(schema))


def same_pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each a id is linked to the b id with the same bytes: (a, texts).

    Every task adds up one vector as long as the vocabulary, so nothing but the
    vectors' entries is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column("same").flatten().to_numpy(zero_copy_only=False), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids], pa.int64())], names=["a", "texts"])

    return aligned.select("same").mapInArrow(count, "a int, texts long").groupBy("a").agg(F.sum("texts").alias("texts"))


def _vector(rows: list, column: str) -> np.ndarray:
    """A vector by a id; ids without a row have 0."""
    vector = np.zeros(max((row["a"] for row in rows), default=-1) + 1, np.int64)
    for row in rows:
        vector[row["a"]] = row[column] or 0
    return vector


def align_vocabularies(docs: DataFrame, path_a: str, path_b: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Line up the tokens of two vocabularies and rate each text's links by the whole corpus.

    Vocabulary a is a byte-level one (.json), b one of sentence pieces (.model). Both
    encode the text with a space before it, without special tokens. Places where tokens of
    both end cut a text into groups; tokens are linked where their bytes overlap. The count
    of a pair of ids is the number of texts that hold it linked.

    Returns one row per row of ``docs``: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best
    (links whose pair has the highest count of its a id), count_sum (over links) and
    groups_sha256, the checksum of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Most tokens have a twin with the same bytes in the other vocabulary. Such pairs are
    counted in vectors as long as the vocabulary; only the others are shuffled to be counted.
    To rate links, counts of the ids and of the pairs with more than 1 in ``frequent`` of all
    occurrences go to every task; there are always fewer than ``frequent`` of these. The
    remaining pairs, none of which is frequent, are joined.

    A text that is null, empty or changed by a vocabulary (its tokens' bytes differ) has no
    tokens, zeros and an empty checksum. Repeated rows count as texts of their own, an empty
    table gives no rows, and other columns are ignored.
    """
    aligned = stored(align_texts(docs, path_a, path_b).withColumn("row_id", F.monotonically_increasing_id()), "aligned")
    same = stored(same_pair_counts(aligned), "same-pairs")
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("texts"))
    pairs = stored(pairs, "other-pairs")
    highest = same.select("a", "texts").unionByName(pairs.select("a", "texts")).groupBy("a").agg(F.max("texts").alias("texts"))
    # both have at most one row per id of the vocabulary
    same_texts, best = _vector(same.collect(), "texts"), _vector(highest.collect(), "texts")
    limit = (pairs.agg(F.sum("texts")).first()[0] or 0) // frequent
    known = pairs.where(F.col("texts") > limit).toArrow()
    codes = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
    order = np.argsort(codes)
    shared = docs.sparkSession.sparkContext.broadcast((same_texts, best, codes[order], known["texts"].to_numpy()[order]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same_texts, best, codes, texts = shared.value
        for batch in batches:
            values = {name: batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for name in LISTS}
            of_same, of_pair = (np.repeat(np.arange(batch.num_rows), batch.column(name).value_lengths()) for name in ("same", "a"))
            wanted = values["a"] << 32 | values["b"]
            place = np.minimum(np.searchsorted(codes, wanted), max(0, len(codes) - 1))
            is_known = codes[place] == wanted if len(codes) else np.zeros(len(wanted), bool)
            counts = [same_texts[values["same"]], texts[place[is_known]]]
            tops = [counts[0] == best[values["same"]], counts[1] == best[values["a"][is_known]]]
            rows, times = [of_same, of_pair[is_known]], [values["same_n"], values["n"][is_known]]
            total, top = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, count, is_top, n in zip(rows, counts, tops, times, strict=True):
                np.add.at(total, row, count * n)
                np.add.at(top, row, is_top * n)
            lengths = np.bincount(of_pair[~is_known], minlength=batch.num_rows)
            rest = [_list(values[name][~is_known], lengths) for name in ("a", "b", "n")]
            names = ["row_id", "count_sum", "n_best", "a", "b", "n"]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), pa.array(total), pa.array(top), *rest], names=names)

    schema = "row_id long, count_sum long, n_best long, a array<int>, b array<int>, n array<int>"
    rated = aligned.select("row_id", *LISTS).mapInArrow(rate, schema)
    rest = rated.select("row_id", F.explode(F.arrays_zip("a", "b", "n")).alias("pair")).select("row_id", "pair.*")
    rest = rest.join(pairs.where(F.col("texts") <= limit), ["a", "b"]).join(F.broadcast(highest.withColumnRenamed("texts", "most")), "a")
    rest = rest.select("row_id", (F.col("texts") * F.col("n")).alias("count_sum"), F.when(F.col("texts") == F.col("most"), F.col("n")).alias("n_best"))
    rates = rated.select("row_id", "count_sum", "n_best").unionByName(rest).groupBy("row_id")
    rates = rates.agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.join(rates, "row_id").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
