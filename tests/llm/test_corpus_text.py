"""Operators on document texts: near duplicates, benchmark passages, languages, quality, licences."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import decontamination, language, licences, near_duplicates, quality

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, count string, root string, node string"
"""Documents with some further columns whose names the operators use themselves."""


def documents(spark, texts: dict | list):
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", "x", "x") for i, t in pairs], COLUMNS)


def prose(seed: int, words: int) -> list[str]:
    """Made-up text: random words from a small vocabulary."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(500)}" for _ in range(words)]


def brute_components(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(sorted(texts), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (root[i], len(sets[i])) for i in texts}


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 120)
    texts = {k: " ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 60, 3)}
    drift = list(base)
    for k in range(100, 125):  # a chain in which each text differs a little from the one before
        drift[(k * 7) % 120] = f"drift{k}"
        texts[k] = " ".join(drift)
    texts |= {200 + k: " ".join(prose(k + 2, 60)) for k in range(20)}
    texts |= {300: None, 301: "", 302: " \n ", 303: "Two words", 304: "two  WORDS", 305: " ".join(prose(99, 30_000))}
    found = near_duplicates.link_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == brute_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_repeated_and_no_rows(spark):
    same = near_duplicates.link_near_duplicates(documents(spark, [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")]))
    assert [r.component_id for r in same.collect()] == [3, 3, 3]
    assert near_duplicates.link_near_duplicates(documents(spark, {1: "x"}).limit(0)).count() == 0


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 4)
    base = prose(5, 80)
    texts = {k: " ".join([*base[:k], f"new{k}", *base[k + 1 :]]) for k in range(30)}
    found = near_duplicates.link_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == brute_components(texts)


@pytest.mark.parametrize("block", [1, 1000])
def test_benchmark_passages_equal_a_plain_search(spark, block):
    item = prose(11, 14)
    items = spark.createDataFrame(
        [(1, " ".join(item), "x"), (2, "Short item!", "x"), (3, None, "x"), (10, " ".join(item[:10]), "x"), (1, " ".join(item), "x")],
        "item_id long, text string, spans string",
    )
    texts = {
        1: "before " + " ".join(item[2:13]).upper() + " after",
        2: "a short-item here, short item",
        3: " ".join(item[:9]),
        4: None,
        5: "",
        6: " ".join(item) + " and " + " ".join(item[:10]),
    }
    found = decontamination.find_benchmark_passages(documents(spark, texts), items, block_windows=block).collect()
    spans = {r.doc_id: ([(s.start, s.end) for s in r.spans], r.item_ids, r.n_words) for r in found}
    assert spans == {
        1: ([(1, 12)], ["1"], 13),
        2: ([(1, 3), (4, 6)], ["2"], 6),
        3: ([], [], 9),
        4: ([], [], 0),
        5: ([], [], 0),
        6: ([(0, 14), (15, 25)], ["1", "10"], 25),
    }


def test_no_benchmark_marks_nothing(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents(spark, {1: "a b"}), items).collect()
    assert [(r.doc_id, r.n_words, r.spans) for r in found] == [(1, 2, [])]


# Made-up sentences in three languages for the test.
SENTENCES = {
    "en": "the people of this town have walked along the river with their children since the morning",
    "de": "die leute dieser stadt gehen seit dem morgen mit ihren kindern am fluss entlang und sprechen",
    "fr": "les habitants de cette ville marchent depuis ce matin avec leurs enfants au bord de la rivière",
}


def test_languages_from_text_and_other_evidence(spark):
    rows = [(k, " ".join(random.Random(k).sample(t.split(), 12)), lang, lang, f"{lang}.example", f"a.{lang}.example")
            for lang, t in SENTENCES.items() for k in range(12)]
    rows += [
        (90, SENTENCES["de"], "en-GB", None, None, None),  # the text outweighs a wrong declaration
        (91, "ok", None, "fr", "fr.example", "a.fr.example"),  # the address decides where the text says little
        (92, "1234 !!", "en", None, None, None),
        (93, None, None, None, None, None),
        (94, "Это предложение написано на другом языке и другими буквами, и его слов нет в корпусе", None, None, None, None),
    ]
    records = spark.createDataFrame(rows, "id int, text string, declared string, suffix string, domain string, host string")
    found = language.identify_languages(records).collect()
    assert len(found) == len(rows)
    judged = {r.id: (r.language, r.accepted) for r in found if r.id >= 90}
    assert judged == {90: ("de", True), 91: ("fr", True), 92: (None, False), 93: (None, False), 94: ("other", False)}
    assert all(r.language == r.declared for r in found if r.id < 90)
    assert language.identify_languages(records.limit(0)).count() == 0


def test_quality_is_learned_and_held_out_labels_are_not_used(spark):
    texts = {k: " ".join(prose(k, 60)) if k % 2 else " ".join(w.upper() + "!!" for w in prose(k, 60)) for k in range(200)}
    labels = spark.createDataFrame([(k, k % 2, 0) for k in texts] + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts | {500: None, 501: ""})
    held = labels.where(quality.held_out()).select("doc_id").distinct()
    scored = quality.score_quality(docs, labels).collect()
    right = [r.predicted == r.doc_id % 2 for r in scored if r.held_out and r.doc_id < 500]
    assert len(right) == held.count() > 20 and sum(right) >= 0.9 * len(right)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 202
    wrong = labels.withColumn("quality", quality.F.when(quality.held_out(), 1 - labels.quality).otherwise(labels.quality))
    assert sorted(r.score for r in quality.score_quality(docs, wrong).collect()) == sorted(r.score for r in scored)
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_licence_notices(spark):
    texts = {
        1: "Some text.\nReleased under the MIT License.\nMore text.\r\nLicensed under CC BY-NC 4.0.",
        2: "He lost his driving licence under the old bridge.",
        3: None,
        4: "",
        5: "word " * 50_000 + "\nThis work is licensed under the GNU General Public License, version 3.",
    }
    found = {r.doc_id: r.families for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {1: ["cc-by-nc", "mit"], 2: [], 3: [], 4: [], 5: ["gpl"]}
    assert licences.scan_licences(documents(spark, {1: "x"}).limit(0)).count() == 0


def test_licence_notices_in_wrapped_and_long_lines(spark):
    # made-up documents around well-known notices
    mit = (
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
        "documentation files (the \"Software\"), to deal\n# in the Software without restriction, including without limitation the rights"
    )
    texts = {
        1: mit,
        2: " ".join([*prose(1, 400), "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", *prose(2, 400)]),
        3: "Released under the\n\nMIT",
    }
    found = {r.doc_id: r.families for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {1: ["mit"], 2: ["cc-by-nc", "mit"], 3: []}


def test_every_known_notice_is_found_within_a_text(spark):
    known = [(family, text) for family, texts in licences.TEMPLATES.items() for text in texts]
    texts = {k: " ".join([*prose(k, 30), text, *prose(k + 1, 30)]) for k, (_, text) in enumerate(known)}
    found = {r.doc_id: r.families for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert {known[k][1]: families for k, families in found.items()} == {text: [family] for family, text in known}


def test_licence_lines_of_the_documents(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "All rights reserved.": "all-rights-reserved",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    }
    texts = {k: "\n".join([" ".join(prose(k, 50)), line, " ".join(prose(k + 9, 50))]) for k, line in enumerate(lines)}
    found = {r.doc_id: r.families for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {k: [family] for k, family in enumerate(lines.values())}


def test_scoring_a_batch_holds_one_text_at_a_time():
    texts = pa.array([" ".join(prose(seed, 1000)) for seed in range(500)])
    table = np.ones((1 << language.BITS, 5), np.float32)
    language.text_scores(texts[:1], table)
    tracemalloc.start()
    letters, scores = language.text_scores(texts, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(letters) == len(scores) == 500
    assert scores[0] == pytest.approx([letters[0] * language.TEXT_WEIGHT] * 5)
    assert peak < 1_000_000
