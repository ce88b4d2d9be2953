"""Conversations, web pages, vectors, and the document pipeline."""

from __future__ import annotations

import math
import random

import pytest

import corpus_pipeline
from deskpulse.llm import chat, extraction, neighbours

# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "Ann", "Hello <|end|> all"),
    (1, 2, "bob", None),
    (1, 3, "ann", "Bye"),
    (1, 3, "ann", "Bye"),
    (2, None, None, "Who?"),
    (3, 0, "system", "Alone"),
]


def test_each_participant_is_the_assistant_once(spark):
    rows = spark.createDataFrame([(*row, "x") for row in TURNS], "conv_id long, turn long, role string, text string, part string")
    found = {(r.conv_id, r.speaker): r for r in chat.rotate_perspectives(rows).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|start|>system\nBe brief.<|end|>\n<|start|>assistant\nHello <||end|> all<|end|>\n"
        "<|start|>user name=bob\n<|end|>\n<|start|>assistant\nBye<|end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.assistant_spans] == ["Hello <||end|> all<|end|>\n", "Bye<|end|>\n"]
    assert [found[1, "bob"].text[s.start : s.end] for s in found[1, "bob"].assistant_spans] == ["<|end|>\n"]


def test_long_conversations_come_in_parts(spark):
    rows = spark.createDataFrame([(1, k, "ab"[k % 2], f"m{k}") for k in range(150)], "conv_id long, turn long, role string, text string")
    found = chat.rotate_perspectives(rows).where("speaker = 'a'").orderBy("part").collect()
    assert [r.n_turns for r in found] == [64, 64, 22]
    assert "".join(r.text for r in found).count("<|start|>assistant\n") == 75


def page(body: str) -> str:
    return f"<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav>{body}<footer>&copy; x</footer></body></html>"


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp; B</h1><script>var t='</p>';</script><p>One\n <b>two</b>.<p>a &lt; b<br>c<div class='comments'><p>No</div></article>"
    plain = "<div id=content><p>{0} first paragraph of text</p><p>second {0}</p></div><div class=sidebar>Other</div><aside>Ad</aside>"
    pages = [
        (1, "http://a.example/1", page(article)),
        (2, "http://a.example/2", page("<div class='cookie-notice'>Accept</div>" + article)),
        (3, "http://b.example/1", page(plain.format("x"))),
        (4, "http://b.example/2", page(plain.format("y") + "<form>Search</form>")),
        (5, None, None),
        (6, "http://b.example/3", ""),
        (7, "not an address", "just text &eacute;  here"),
    ]
    rows = spark.createDataFrame([(*row, "x", "x") for row in pages], "page_id long, url string, html string, host string, path string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(rows).collect()}
    assert found[1] == found[2] == "A & B\nOne two.\na < b c"
    assert found[3] == "x first paragraph of text\nsecond x" and found[4] == "y first paragraph of text\nsecond y"
    assert (found[5], found[6], found[7]) == ("", "", "just text é here")
    assert extraction.extract_main_text(rows.limit(0)).count() == 0


def test_wrappers_have_optional_and_repeated_groups():
    one = extraction.page_expression("<div><h2>a</h2><p>b</p><h2>c</h2><p>d</p></div>")
    other = extraction.page_expression("<div><h2>a</h2><p>b</p></div><hr><table><tr><td>x</table>")
    merged = extraction.merge(one, other)
    assert [(part.label, part.optional) for part in merged.parts] == [("div", False), ("table", True)]
    group = one.parts[0].parts[0]
    assert (group.label, group.repeated, [part.label for part in group.parts]) == ("()", True, ["h2", "p"])


@pytest.mark.parametrize("shard", [40, 10_000])
def test_neighbours_equal_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 8)
    draw = random.Random(3)
    vectors = {k: [float(draw.randrange(-4, 5)) + 0.5 for _ in range(6)] for k in range(150)}
    vectors |= {k: vectors[0] for k in range(200, 260)}  # many equal vectors
    odd = [(900, None), (901, [0.0] * 6), (902, [math.nan] + [1.0] * 5), (903, [None] + [1.0] * 5), (904, []), (905, [math.inf] * 6)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=7).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in [k for k in vectors if k % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query)
        assert got.pop(query) == [(k, -s) for s, k in scores[:7]]
    assert not got and neighbours.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    draw = random.Random(1)
    # made-up words for the test
    sentence = lambda n: " ".join(draw.choice("river morning people children walked along their town with since have this".split()) + draw.choice(["", "s", "ed"]) for _ in range(n))
    clean = {k: sentence(60) for k in range(80)}
    noisy = {100 + k: sentence(60).upper().replace(" ", "!! ") for k in range(40)}
    item = sentence(20)
    special = {200: clean[5], 201: sentence(40) + " " + item, 202: None, 203: "12 34"}
    texts = [*clean.items(), *noisy.items(), *special.items(), (6, clean[6])]
    docs = spark.createDataFrame([(k, t, "en", "web", 1, "kept") for k, t in texts], "doc_id long, text string, lang string, source string, n_chars long, node string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 100)) for k in [*clean, *noisy]], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(clean)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == sorted(clean)


def test_unrelated_documents_without_or_with_the_same_id_stay(spark):
    # made-up texts for the test
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (7, text("d")), (7, text("e")), (None, text("e")), (8, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    wanted = [(None, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e"))]
    assert sorted(map(tuple, kept), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("opening", ["<div class='has-sidebar'>", "<div class='no-comments'>", "<div id='search-page'>", "<form>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_only_what_is_beside_the_main_text_is_marked(opening, tag):
    text = page(f"{opening}<{tag}><p>The first and long paragraph</p><div class='comments'>No</div></{tag}>")
    marked = [value for kind, value in extraction.events(text) if kind == "open" and value.endswith("!")]
    assert [value for value in marked if value != "head!"] == ["nav!", "div.comments!", "footer!"]


def main_texts(spark, bodies: list[str]) -> list[str]:
    """The main text of pages of one host with these bodies."""
    rows = spark.createDataFrame([(k, f"http://a.example/{k}", page(body)) for k, body in enumerate(bodies)], "page_id long, url string, html string")
    return [r.text for r in extraction.extract_main_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("opening", ["<div class='has-sidebar'>", "<div class='no-comments'>", "<div id='search-page'>", "<form>", "<div class='search'>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_elements_around_the_main_text_are_not_beside_it(opening, tag):
    text = page(f"{opening}<{tag}><p>The first and long paragraph</p><div class='comments'>No</div></{tag}>")
    assert extraction.extract(text, extraction.content_paths(extraction.page_expression(text))) == "The first and long paragraph"


def test_text_beside_the_largest_element_stays(spark):
    bodies = [f"<h1>Title {k}</h1><p>Follow us</p><div class='entry'><p>The long text of page {k}</p><p>goes on {k}</p></div>" for k in "abc"]
    assert main_texts(spark, bodies) == [f"Title {k}\nThe long text of page {k}\ngoes on {k}" for k in "abc"]


def test_articles_with_ids_of_their_own(spark):
    bodies = [f"<div>Beside</div><article id='post-{k}'><p>Text {k}</p></article><section><article id='more-{k}'>More {k}</article></section>" for k in range(4)]
    assert main_texts(spark, bodies) == [f"Text {k}\nMore {k}" for k in range(4)]


def rendering(turns: list[tuple], assistant: str) -> str:
    """The whole conversation from one perspective, rendered in plain Python."""
    heads = {assistant: "assistant", "system": "system"}
    return "".join(f"<|start|>{heads.get(role, f'user name={role}')}\n{text}<|end|>\n" for _, _, role, text in turns)


@pytest.mark.parametrize("n", [1, 64, 65, 1000])
def test_joined_parts_are_the_whole_conversation(spark, n):
    # chat turns made up for the test
    turns = [(1, 0, "cy", "Hi"), *[(1, k, "system" if k % 50 == 7 else "ab"[k % 2], f"m{k}") for k in range(1, n)]]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.rotate_perspectives(rows).orderBy("part").collect()
    for speaker in {role for _, _, role, _ in turns} - {"system"}:
        parts = [r for r in found if r.speaker == speaker]
        assert [r.part for r in parts] == list(range((n + 63) // 64)) and sum(r.n_turns for r in parts) == n
        assert "".join(r.text for r in parts) == rendering(turns, speaker)
        learned = [r.text[s.start : s.end] for r in parts for s in r.assistant_spans]
        assert learned == [f"{text}<|end|>\n" for _, _, role, text in turns if role == speaker]


def test_turns_without_a_conversation_stay_apart(spark):
    # chat turns made up for the test
    turns = [(None, 0, "ann", "Hi"), (None, 0, "bob", "No"), (None, 70, "ann", "Bye"), (None, 0, "system", "x"), (1, 0, "ann", "Hi")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = sorted((r.conv_id or 0, r.speaker, r.text) for r in chat.rotate_perspectives(rows).collect())
    assert found == sorted((turn[0] or 0, turn[2], rendering([turn], turn[2])) for turn in turns if turn[2] != "system")


@pytest.mark.parametrize("opening", [
    "<div class='post-comments'>", "<div class='comment-list'>", "<div id='comments-12'>", "<article class='comment'>", "<section id=userComments>",
])
@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("inside", [True, False])
def test_reader_comments_are_beside_the_main_text(spark, opening, tag, inside):
    comments = f"{opening}<p>{'I liked this very much. ' * 9}</p></{opening[1:].split()[0]}>"
    body = f"<{tag} class='comments-open'><p>The text</p>" + (f"{comments}</{tag}>" if inside else f"</{tag}>{comments}")
    text = page(body)
    assert extraction.extract(text, extraction.content_paths(extraction.page_expression(text))) == "The text"


def test_equal_scores_go_to_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 8)
    order = random.Random(5).sample(range(256), 256)
    vectors = {i: [float(value >> bit & 1) for bit in range(8)] for i, value in enumerate(order) if value}
    rows = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query, near in got.items():
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query)
        assert near == [k for _, k in scores[:5]]
