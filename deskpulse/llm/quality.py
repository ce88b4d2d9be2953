"""Text quality classifier: averaged vectors of hashed words and character n-grams, trained here."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import character_ngrams, code_points, hash_words, texts_of

BITS = 17
NGRAM_SIZES = (2, 4)
DIMENSIONS = 8
STEPS = 16_000
# Each text counts as if it had so many further features that say nothing, so a few words decide little.
PLAIN_FEATURES = 100
REPEATED_WORD = np.uint32(0)
LEARNING_RATE = 0.5
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.7


def features(text: str | None) -> np.ndarray:
    """Buckets of the words, words said twice running and character n-grams of a whole text, case and signs included."""
    text = text or ""
    characters = code_points(text)
    hashes = hash_words(text.encode().split())
    words = (hashes >> np.uint64(64 - BITS)).astype(np.uint32)
    repeats = np.full(np.count_nonzero(hashes[1:] == hashes[:-1]), REPEATED_WORD)
    return np.concatenate([words, repeats, *[character_ngrams(characters, size, BITS) for size in NGRAM_SIZES]])


def train(examples: list[tuple[str | None, int]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn bucket vectors and a softmax layer by stochastic gradient descent.

    As documents are averaged, the layer can be applied to the vectors once:
    returns each bucket's share in the logit of label 1, and the bias. Without
    examples every score is 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.zeros(2, np.float32)
    bags = []
    for text, label in examples:
        buckets, counts = np.unique(features(text), return_counts=True)
        bags.append((buckets, (counts / (counts.sum() + PLAIN_FEATURES)).astype(np.float32), label))
    for step in range(STEPS if bags else 0):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        buckets, shares, label = bags[order[step % len(bags)]]
        rate = LEARNING_RATE * (1 - step / STEPS)
        hidden = shares @ vectors[buckets]
        logits = hidden @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = layer @ error
        layer -= rate * np.outer(hidden, error)
        bias -= rate * error
        # a feature's own share is tiny in a long text, so its vector moves at a rate scaled to the text's length
        vectors[buckets] -= rate * len(buckets) / 10 * np.outer(shares, back)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def training_examples(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[tuple[str | None, int]]:
    """Texts and labels of at most ``most`` labelled documents that are not held out.

    The sample is drawn by a hash of the id, so it does not depend on the order of
    rows. Documents with contradicting labels are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"), F.max("quality").alias("high")
    )
    sample = known.where("quality = high").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(most)
    return [(row["text"], int(row["quality"])) for row in rows.select("text", "quality").toLocalIterator()]


def _score(text: str | None, weights: np.ndarray, bias: float) -> float:
    buckets = features(text)
    logit = bias + weights[buckets].sum(dtype=float) / (len(buckets) + PLAIN_FEATURES)
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def keep_good_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`score_quality` predicts to be good; none is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(train(training_examples(docs, labels, most)))

    @F.arrow_udf("boolean")
    def is_good(texts: pa.Array) -> pa.Array:
        return pa.array([bool(_score(text.as_py(), *shared.value) >= THRESHOLD) for text in texts], pa.bool_())

    return docs.where(is_good("text"))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every whole text from 0 to 1: higher means that quality label 1 is likelier.

    The classifier learns from the texts of at most ``most`` labelled documents;
    language, source, ids and labels are no input of a score. Returns one row per
    row of ``docs``: doc_id, held_out, score, predicted (1 from a score of 0.7), text_hash.

    A null or empty text gets the classifier's bias alone; repeated rows score
    alike; an empty table gives no rows; without labels each score is 0.5; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(training_examples(docs, labels, most)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(_score(text.as_py(), *shared.value)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(scores, pa.float64())],
                names=["doc_id", "text_hash", "score"],
            )

    return texts_of(docs).mapInArrow(score, "doc_id long, text_hash long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "text_hash"
    )
