"""Token counts and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.llm import packing, tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
ODD = ["", " ", "a  b\n\n c", "<|endoftext|> x<|endoftext|>", "I'm 12 ça va　 \x1c!", "x" * 5000, "né " * 3000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str, text: str) -> list[int]:
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path(name)).encode(text)
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path(name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_the_library(name):
    encoder = tokens.encoder(path(name))
    for text in ODD:
        assert encoder.ids(text).tolist() == plain_ids(name, text)


@settings(max_examples=100, deadline=None)
@given(st.text(max_size=60), st.integers(1, 20))
def test_cut_texts_keep_their_tokens(text, longest):
    encoder = tokens.encoder(path(FILES[0]))
    cut = list(tokens.pieces(text, longest))
    assert "".join(cut) == text
    assert [i for piece in cut for i in encoder.ids(piece).tolist()] == plain_ids(FILES[0], text)


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("batch_bytes", [1, 100, 1 << 20])
def test_batches_count_as_single_texts_do(name, batch_bytes):
    texts = [None, *ODD, "<|endoftext|", ">", "end", "<|endoftext|>", "", " next"]
    expected = [len(plain_ids(name, text)) if text else 0 for text in texts]
    assert tokens.encoder(path(name)).counts(texts, batch_bytes).tolist() == expected


def test_parts_of_long_texts_are_counted_together(monkeypatch):
    encoder = tokens.encoder(path(FILES[0]))
    monkeypatch.setattr(encoder, "cut", lambda text: tokens.pieces(text, 50))
    texts = ["né so " * 300, "x", "<|endoftext|> y " * 40]
    assert encoder.counts(texts, 200).tolist() == [len(plain_ids(FILES[0], text)) for text in texts]


def test_counts(spark):
    rows = [(k, text, "x") for k, text in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(docs, path(FILES[0])).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        text = rows[row.doc_id][1] or ""
        count = len(plain_ids(FILES[0], text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 512)


@pytest.mark.parametrize("group", [500, packing.GROUP_TOKENS])
def test_packing_is_an_exact_round_trip(spark, group):
    texts = [None, *ODD, *["same text again " * 20] * 40, *[f"text {k} " * (k % 90) for k in range(200)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack_documents(docs, path(FILES[0]), window=256, group_tokens=group).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for k, text in enumerate(texts):
        joined = [i for _, ids, _ in sorted(pieces[k]) for i in ids]
        assert joined == [*plain_ids(FILES[0], text or ""), 0] and {n for *_, n in pieces[k]} == {len(joined)}
    padding = 0
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 256
        padding += 0 if filled & (filled - 1) == 0 else 256 - filled
    assert padding <= 0.01 * sum(row.length for row in found)


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, path(FILES[0])).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, path(FILES[0]), window=1000)
