"""Token ids and token counts of whole texts, for public tokenizer files."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20
LONGEST_PIECE = 1 << 20

# How byte-level vocabularies divide a text into words before merging bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A byte-level vocabulary always begins a new token at a space that is followed by another character.
SAFE_BOUNDARY = re.compile(r" (?=\S)")


def pieces(text: str, longest: int = LONGEST_PIECE, boundary: re.Pattern[str] = SAFE_BOUNDARY) -> Iterator[str]:
    """Cut a long text at safe boundaries, so that its pieces' tokens together are the text's tokens."""
    start = 0
    while len(text) - start > longest:
        cut = boundary.search(text, start + longest)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Encoder:
    """Token ids of texts for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    A plain byte-level vocabulary runs on a faster encoder that gives the same
    ids; its long texts are cut at safe boundaries, which bounds memory. Any
    other file runs on its own library, whole text by whole text. Strings of
    special tokens inside a text become those tokens where the library does so
    by default. No begin, end or padding token is added.
    """

    def __init__(self, path: str):
        self.cut: Callable[[str], Iterable[str]] = lambda text: [text]
        if path.endswith(".model"):
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda text: np.asarray(processor.encode(text), dtype=np.uint32)
            self._count = lambda texts: [len(ids) for ids in processor.encode(texts)]
            return
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        ranks = byte_ranks(settings)
        if ranks is None:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda text: np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            self._count = lambda texts: [len(found.ids) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
            return
        import tiktoken

        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        fast = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._encode = lambda text: np.concatenate(
            [fast.encode_to_numpy(piece, allowed_special="all") for piece in pieces(text)]
        )
        self.cut = pieces
        # A special token parts two texts without changing their tokens, if none can begin within a text and end in the mark.
        mark = next(iter(special), None)
        if mark is None or any(mark[0] in token[1:] for token in special):
            self._count = lambda texts: [len(fast.encode_to_numpy(text, allowed_special="all")) for text in texts]
            return

        def count(texts: list[str]) -> np.ndarray:
            ids = fast.encode_to_numpy(mark.join([*texts, ""]), allowed_special="all")
            marks = np.flatnonzero(ids == special[mark])
            ends = marks[np.cumsum([text.count(mark) + 1 for text in texts]) - 1]
            return np.diff(ends, prepend=-1) - 1

        self._count = count

    def ids(self, text: str | None) -> np.ndarray:
        """The token ids of ``text`` as unsigned 32-bit numbers; none for a null or empty text."""
        return self._encode(text) if text else np.empty(0, np.uint32)

    def counts(self, texts: Iterable[str | None], batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """The number of tokens of each text, encoded in batches of about ``batch_bytes`` bytes.

        Long texts are cut at safe boundaries where the vocabulary has them, so a batch may
        hold many short texts or a part of a long one.
        """
        totals: list[int] = []
        owners: list[int] = []
        batch: list[str] = []
        held = 0

        def encode() -> None:
            for owner, count in zip(owners, self._count(batch), strict=True):
                totals[owner] += int(count)
            owners.clear()
            batch.clear()

        for at, text in enumerate(texts):
            totals.append(0)
            for piece in self.cut(text) if text else ():
                size = len(piece.encode())
                if batch and held + size > batch_bytes:
                    encode()
                    held = 0
                owners.append(at)
                batch.append(piece)
                held += size
        if batch:
            encode()
        return np.array(totals, np.int64)


def byte_ranks(settings: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte strings, if it is plain byte-level and merges in the order of its ids."""
    before, model = settings.get("pre_tokenizer") or {}, settings["model"]
    added = settings.get("added_tokens", [])
    plain = (
        settings.get("normalizer") is None
        and model.get("type") == "BPE"
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space", True)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
    )
    if not plain:
        return None
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    vocabulary = model["vocab"]
    merged = ("".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"])
    if any(vocabulary[token] != 256 + i for i, token in enumerate(merged)):
        return None
    special = {token["content"] for token in added}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of ``path``, loaded once per worker."""
    return Encoder(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Count the UTF-8 bytes and tokens of every whole text.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit
    (more than ``limit`` tokens). Only lengths leave the workers. A null text
    counts as empty, an empty text has no tokens, repeated rows are counted
    each, an empty table gives no rows, and other columns are ignored.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer_path).counts
        for batch in batches:
            texts = batch.column("text")
            counts = count(text.as_py() for text in texts)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
