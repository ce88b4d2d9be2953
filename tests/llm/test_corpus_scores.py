"""Toxicity scores, aligned vocabularies and the filter audit, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from deskpulse.llm import alignment, filter_audit, toxicity

COLUMNS = "doc_id long, text string, source string, part string, a string, score string"
"""Documents with some further columns whose names the operators use themselves."""


def documents(spark, rows: list):
    return spark.createDataFrame([(i, text, source, "x", "x", "x") for i, text, source in rows], COLUMNS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_texts(seed: int, count: int) -> dict[int, tuple[str, int]]:
    """Made-up texts: only an insult beside the name of a group is toxic."""
    draw, texts = random.Random(seed), {}
    for k in range(count):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = [f"w{draw.randrange(300)}" for _ in range(draw.randrange(20, 200))]
        words += ["Vermin!"] * insult + ["strangers"] * group
        draw.shuffle(words)
        texts[k] = (" ".join(words), int(insult and group))
    return texts


def test_pairs_of_terms_are_learned(spark):
    texts = toxic_texts(1, 1500)
    docs = documents(spark, [(k, text, "s") for k, (text, _) in texts.items()] + [(None, None, None), (5000, "", "s"), (5000, "", "s")])
    labels = spark.createDataFrame([(k, toxic, 0) for k, (_, toxic) in texts.items()] + [(None, 1, 0)], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    assert len(scored) == len(texts) + 3 and all(0 <= row.score <= 1 for row in scored)
    right = [row.predicted == texts[row.doc_id][1] for row in scored if row.held_out and row.doc_id < 5000]
    assert len(right) > 200 and sum(right) >= 0.97 * len(right)
    held = toxicity.held_out()
    wrong = labels.withColumn("toxic", toxicity.F.when(held, 1 - labels.toxic).otherwise(labels.toxic))
    assert sorted(row.score for row in toxicity.score_toxicity(docs, wrong).collect()) == sorted(row.score for row in scored)
    assert {row.score for row in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_training_sample_is_bounded(spark):
    texts = toxic_texts(2, 60)
    docs = documents(spark, [(k, text, "s") for k, (text, _) in texts.items()])
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in texts.items()], "doc_id long, toxic int")
    assert len(toxicity.training_examples(docs, labels, 10, 10**6)) == 10
    few = toxicity.training_examples(docs, labels, 60, 500)
    assert 0 < len(few) < 40 and sum(len(terms) for terms, _ in few) <= 500


ODD_TEXTS = [
    None, "", " ", "a  b\n\n c", "<|endoftext|> x</s><s>", "I'm 12 ça va　 \x1c!", "the ▁ sign", "aaaaaaa aaaa aa", "née 東京 🙂 ok",
    "Plain words in a plain sentence.", "Plain words in a plain sentence.", "plain plain words " * 400, "  two spaces  and\ttabs ",
]


def plain_alignment(texts: list) -> list[tuple]:
    """The alignment by comparing all pairs of tokens, with the tokenizer libraries themselves."""
    import sentencepiece

    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    bytes_a = alignment.ByteTokens(vocabulary("byte_bpe_50k.json")).bytes
    found, texts_with = [], Counter()
    for text in texts:
        sides = []
        whole = (" " + (text or "")).encode()
        for ids, token_bytes in (
            (a.encode(" " + (text or ""), add_special_tokens=False).ids, bytes_a.__getitem__),
            (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
        ):
            spans, start = [], 0
            for i in ids:
                spans.append((i, start, start := start + len(token_bytes(i))))
            sides.append(spans if text and b"".join(map(token_bytes, ids)) == whole else [])
        if not all(sides):
            found.append(None)
            continue
        links = []
        for (i, s, e), (k, t, f) in itertools.product(*sides) if len(whole) < 300 else ():
            if max(s, t) < min(e, f):
                links.append((i, k))
        if len(whole) >= 300:
            owner = {}
            for k, t, f in sides[1]:
                owner |= dict.fromkeys(range(t, f), (k, t))
            links = [(i, k) for i, s, e in sides[0] for k, _ in dict.fromkeys(owner[p] for p in range(s, e))]
        texts_with.update(set(links))
        ends = {e for _, _, e in sides[0]} & {e for _, _, e in sides[1]}
        groups, at = [], 0
        for end in sorted(ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if at <= s and e <= end) for side in sides))
            at = end
        found.append((len(sides[0]), len(sides[1]), links, groups))
    best = defaultdict(int)
    for (i, _), n in texts_with.items():
        best[i] = max(best[i], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if row is None else (
            row[0], row[1], len(row[3]), len(row[2]), sum(texts_with[link] == best[link[0]] for link in row[2]),
            sum(texts_with[link] for link in row[2]), hashlib.sha256(";".join(row[3]).encode()).hexdigest(),
        )
        for row in found
    ]


@pytest.mark.parametrize("frequent", [3, alignment.FREQUENT_PAIRS])
def test_alignment_equals_comparing_all_tokens(spark, frequent):
    draw = random.Random(4)
    syllables = ["ti", "on", "the", "ing", " ", " ", "é", "ß", "Q", "7", ", ", "\n"]
    texts = ODD_TEXTS + ["".join(draw.choice(syllables) for _ in range(draw.randrange(1, 90))) for _ in range(60)]
    docs = documents(spark, [(k, text, "s") for k, text in enumerate(texts)])
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_vocabularies(docs, *paths, frequent).collect()}
    assert [found[k] for k in range(len(texts))] == plain_alignment(texts)
    assert alignment.align_vocabularies(docs.limit(0), *paths).count() == 0


def test_long_texts_are_cut_without_changing_their_pieces():
    pieces = alignment.PieceTokens(vocabulary("piece_bpe_32k.model"))
    draw = random.Random(5)
    text = "".join(draw.choice(["word", "  ", " ", "é", "\n", "Tokens "]) for _ in range(3000))
    parts = [part[1:] for part in alignment.pieces(" " + text, 50, alignment.WORD_BOUNDARY)]
    assert len(parts) > 10
    assert [i for part in parts for i in pieces._model.encode(part)] == pieces._model.encode(text)


def plain_audit(rows: list, good: set, toxic: set) -> dict:
    """The audit by applying every order of the filters to every document."""
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    counts, failing = defaultdict(Counter), {}
    for k, (i, text, source) in enumerate(rows):
        text = text or ""
        words = text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [word for word in words if word]
        failing[k] = {
            name
            for name, fails in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": i is not None and smallest[text] < i,
            }.items()
            if fails
        }
    for order in itertools.permutations("ABCDE"):
        for k, (i, _, source) in enumerate(rows):
            first = next((name for name in order if name in failing[k]), None)
            for step, name in enumerate(order, 1):
                count = counts[source or "", "".join(order), step]
                gone = first is not None and order.index(first) < step
                count["kept"] += not gone
                count["removed"] += name == first
                count["redundant"] += name in failing[k] and name != first
                count["unique_fails"] += failing[k] == {name}
                count["good_lost"] += name == first and i in good
                count["toxic_lost"] += name == first and i in toxic
    shapley = Counter()
    for (part, order, step), count in counts.items():
        shapley[part, order[step - 1]] += count["removed"]
    return {
        key: (*[count[name] for name in filter_audit.OUTCOMES], shapley[key[0], key[1][key[2] - 1]]) for key, count in counts.items()
    }


def test_audit_equals_applying_every_order(spark):
    draw = random.Random(6)
    rows = []
    for i in range(60):
        words = [draw.choice(["Ab", "c", "d#", "é"]) + str(draw.randrange(draw.choice([9, 900]))) for _ in range(draw.choice([3, 49, 50, 80]))]
        rows.append((i, " ".join(words), draw.choice(["s1", "s2", "", None])))
    rows += [(60 + i, rows[i % 7][1], "s2") for i in range(20)]
    rows += [(None, rows[0][1], "s1"), (None, None, None), (90, None, "s3"), (91, "", "s3"), (0, rows[0][1], "s1"), (99, "x y " * 40_000, "s3")]
    marks = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(70)] + [(None, 1, 1), (3, None, 1), (200, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents(spark, rows), labels).collect()
    good, toxic = ({i for i, *mark in marks if i is not None and mark[k]} for k in (0, 1))
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == plain_audit(rows, good, toxic)
    assert len(found) == 600 * 4
    assert filter_audit.audit_filters(documents(spark, rows).limit(0), labels).count() == 0


def test_packed_fields_do_not_overflow():
    total = (2**40) * filter_audit.packed_outcomes(1, True, False) + 3 * filter_audit.packed_outcomes(0, False, False)
    first = filter_audit.unpack(total)[0, 0]
    assert dict(zip(filter_audit.OUTCOMES, first.tolist(), strict=True)) == {
        "kept": 3, "removed": 2**40, "redundant": 0, "unique_fails": 2**40, "good_lost": 2**40, "toxic_lost": 0,
    }
