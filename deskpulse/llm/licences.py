"""Find licence notices: a sparse word n-gram classifier with an unknown class, confirmed by templates."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.licence_texts import OTHER_SENTENCES, TEMPLATES

UNKNOWN = "unknown"
STEPS = 400
RATE = 1.0
DECAY = 1e-3
UNKNOWN_MARGIN = 0.9
MIN_PROBABILITY = 0.6
MIN_OVERLAP = 0.6
BUCKETS = 64

WORDS = r"[a-z0-9]+(?:[.\-][a-z0-9]+)*"


def ngrams(text: str) -> list[str]:
    """The distinct words and pairs of neighbouring words of a text."""
    words = re.findall(WORDS, text.lower())
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))})


def _probabilities(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


@lru_cache(maxsize=1)
def train() -> tuple[tuple[str, ...], dict[str, list[float]], list[float]]:
    """Fit a softmax regression on the notices: classes, weights by n-gram, and biases.

    The bias of the unknown class is kept so high that a text whose n-grams are all new
    has that class with ``UNKNOWN_MARGIN`` probability. This holds in every step, so the
    weights of the known notices learn to outweigh it. Each step looks ahead along the
    last one (Nesterov's method).
    """
    classes = (*sorted(TEMPLATES), UNKNOWN)
    samples = [(text, classes.index(family)) for family, texts in sorted(TEMPLATES.items()) for text in texts]
    samples += [(text, len(classes) - 1) for text in OTHER_SENTENCES]
    vocabulary = sorted({gram for text, _ in samples for gram in ngrams(text)})
    place = {gram: i for i, gram in enumerate(vocabulary)}
    inputs = np.zeros((len(samples), len(vocabulary)))
    for row, (text, _) in enumerate(samples):
        own = [place[gram] for gram in ngrams(text)]
        inputs[row, own] = 1 / np.sqrt(len(own))
    wanted = np.eye(len(classes))[[label for _, label in samples]]
    weights, bias = np.zeros((len(vocabulary), len(classes))), np.zeros(len(classes))
    last = weights
    for step in range(STEPS):
        others = np.log(np.exp(bias[:-1]).sum())
        bias[-1] = max(bias[-1], others + np.log(UNKNOWN_MARGIN / (1 - UNKNOWN_MARGIN)))
        ahead = weights + step / (step + 3) * (weights - last)
        error = _probabilities(inputs @ ahead + bias) - wanted
        last, weights = weights, ahead - RATE * (inputs.T @ error / np.sqrt(len(samples)) + DECAY * ahead)
        bias -= RATE * error.mean(axis=0)
    others = np.log(np.exp(bias[:-1]).sum())
    bias[-1] = max(bias[-1], others + np.log(UNKNOWN_MARGIN / (1 - UNKNOWN_MARGIN)))
    return classes, {gram: weights[i].tolist() for gram, i in place.items()}, bias.tolist()


def _grams(words: Column) -> Column:
    """The same n-grams as ``ngrams`` of an array of words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))))


def _strings(values: list[str]) -> Column:
    return F.split(F.lit("|".join(values)), r"\|")


def _map(pairs: dict[str, Column]) -> Column:
    return F.create_map(*[part for key, value in pairs.items() for part in (F.lit(key), value)])


@lru_cache(maxsize=1)
def anchors() -> dict[str, list[tuple[str, int, int, list[str]]]]:
    """For each anchor word the templates that it leads to: family, place of the word, number of words, n-grams.

    A template's anchors are the fewest rare words of which a passage that holds
    ``MIN_OVERLAP`` of the template's n-grams cannot lack all.
    """
    telling = {"license", "licensed", "spdx-license-identifier"}
    found: dict[str, list[tuple[str, int, int, list[str]]]] = {}
    for family, texts in sorted(TEMPLATES.items()):
        for text in texts:
            words, grams = re.findall(WORDS, text.lower()), ngrams(text)
            rare = sorted(set(words), key=lambda word: (word not in telling, -len(word), word))
            chosen: set[str] = set()
            while sum(not chosen & set(gram.split(" ")) for gram in grams) >= MIN_OVERLAP * len(grams):
                chosen.add(rare.pop(0))
            for place, word in enumerate(words):
                if word in chosen:
                    found.setdefault(word, []).append((family, place, len(words), grams))
    return found


def anchor_pattern() -> str:
    """A pattern that every paragraph with enough of some template must match."""
    return r"(?i)(?<![a-z0-9])(?:" + "|".join(re.escape(word) for word in sorted(anchors())) + r")(?![a-z0-9])"


def _passages(words: Column, paragraph: Column) -> Column:
    """Windows of a paragraph's words that line up with a template and hold enough of its n-grams."""
    templates = _map(
        {
            word: F.array(
                *[
                    F.struct(F.lit(family).alias("family"), F.lit(place).alias("place"), F.lit(size).alias("size"), _strings(grams).alias("grams"))
                    for family, place, size, grams in led
                ]
            )
            for word, led in anchors().items()
        }
    )
    numbered = F.transform(words, lambda word, at: F.struct(at.alias("at"), F.lower(word).alias("word")))
    hits = F.filter(numbered, lambda hit: hit["word"].isin(*anchors()))
    lined_up = F.flatten(
        F.transform(
            hits,
            lambda hit: F.transform(
                F.element_at(templates, hit["word"]),
                lambda t: F.struct(
                    F.greatest(hit["at"] - t["place"], F.lit(0)).alias("start"),
                    F.least(hit["at"] - t["place"] + t["size"], F.size(words)).alias("end"),
                    t.alias("template"),
                ),
            ),
        )
    )
    windows = F.transform(
        lined_up,
        lambda w: F.struct(w.alias("at"), F.slice(words, w["start"] + 1, w["end"] - w["start"]).alias("words")),
    )
    compared = F.transform(
        windows, lambda w: F.struct(w["at"].alias("at"), w["words"].alias("words"), _grams(F.transform(w["words"], F.lower)).alias("grams"))
    )
    judged = F.transform(
        compared,
        lambda w: F.struct(
            paragraph.alias("paragraph"),
            w["at"]["start"].alias("start"),
            w["at"]["end"].alias("end"),
            w["at"]["template"]["family"].alias("family"),
            (F.size(F.array_intersect(w["at"]["template"]["grams"], w["grams"])) / F.size(w["at"]["template"]["grams"])).alias("overlap"),
            F.array_join(w["words"], " ").alias("passage"),
            w["grams"].alias("grams"),
        ),
    )
    return F.filter(judged, lambda w: w["overlap"] >= MIN_OVERLAP)


def _logits(grams: Column) -> Column:
    classes, weights, bias = train()
    numbers = lambda row: F.split(F.lit(",".join(map(repr, row))), ",").cast("array<double>")
    buckets: list[dict[str, Column]] = [{"": numbers([0.0] * len(classes))} for _ in range(BUCKETS)]
    for gram, row in weights.items():
        buckets[zlib.crc32(gram.encode()) % BUCKETS][gram] = numbers(row)
    known = F.array(*[_map(bucket) for bucket in buckets])
    rows = F.transform(grams, lambda gram: F.element_at(F.element_at(known, (F.crc32(gram) % BUCKETS + 1).cast("int")), gram))
    sums = F.aggregate(
        F.filter(rows, lambda row: row.isNotNull()),
        numbers([0.0] * len(classes)),
        lambda total, row: F.zip_with(total, row, lambda a, b: a + b),
    )
    return F.zip_with(sums, numbers(bias), lambda total, b: total / F.sqrt(F.greatest(F.size(grams), F.lit(1))) + b)


def _probability(found: Column) -> Column:
    """The probability of the passage's family."""
    place = F.array_position(_strings(list(train()[0])), found["family"]).cast("int")
    own = F.element_at(found["logits"], place)
    return 1 / F.aggregate(found["logits"], F.lit(0.0), lambda total, x: total + F.exp(x - own))


def _best_of_overlapping(found: Column) -> Column:
    """Of passages that share words, the one that holds most of its template; they come in text order."""
    rank = lambda n: F.struct(n["overlap"], n["end"] - n["start"], n["probability"])

    def step(kept: Column, new: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (last["paragraph"] != new["paragraph"]) | (last["end"] <= new["start"])
        return (
            F.when(apart, F.concat(kept, F.array(new)))
            .when(rank(new) > rank(last), F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new)))
            .otherwise(kept)
        )

    return F.aggregate(F.array_sort(found), F.filter(found, lambda _: F.lit(False)), step)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices in every whole text, however its lines are wrapped.

    A paragraph reaches to the next blank line. Windows of its words are lined up with the
    notices known of each family at their rarest words. A window counts if it holds at
    least 0.6 of the notice's n-grams and a logistic regression on sparse word n-grams,
    trained on the notices, gives the family a probability of at least 0.6 against the
    other families and unknown. Of windows that share words the best one stays.

    Returns one row per row of ``docs``: doc_id, families (sorted) and notices with
    passage (the words, without punctuation), family, probability and overlap, in text
    order. A null or empty text has none; repeated rows are scanned alike; an empty table
    gives no rows; other columns are ignored.
    """
    line_end = r"(?>\r\n|\r|\n)"
    paragraphs = F.split(F.coalesce(docs["text"], F.lit("")), rf"{line_end}[ \t]*{line_end}\s*")
    likely = F.filter(paragraphs, lambda text: F.rlike(text, F.lit(anchor_pattern())))
    words = F.transform(likely, lambda text: F.regexp_extract_all(text, F.lit(f"(?i)({WORDS})"), F.lit(1)))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), words.alias("words"))
    rows = rows.select("doc_id", F.flatten(F.transform("words", _passages)).alias("found"))
    scored = F.transform("found", lambda n: n.withField("logits", _logits(n["grams"])).dropFields("grams"))
    rows = rows.select("doc_id", scored.alias("found"))
    rows = rows.select("doc_id", F.transform("found", lambda n: n.withField("probability", _probability(n)).dropFields("logits")).alias("found"))
    sure = F.filter("found", lambda n: n["probability"] >= MIN_PROBABILITY)
    rows = rows.select("doc_id", sure.alias("found")).select("doc_id", _best_of_overlapping(F.col("found")).alias("found"))
    notices = F.transform("found", lambda n: F.struct(*[n[name].alias(name) for name in ("passage", "family", "probability", "overlap")]))
    return rows.select("doc_id", notices.alias("notices")).select(
        "doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices"
    )
