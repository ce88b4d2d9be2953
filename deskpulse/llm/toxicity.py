"""Toxicity of texts: a factorization machine over hashed terms, trained here."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import hash_words, texts_of

BITS = 18
FACTORS = 4
STEM_BYTES = 5
EPOCHS = 12
LEARNING_RATE = 0.1
PENALTY = 2e-3
# Terms of fewer training texts, or spread over toxic and other texts by chance, tell nothing.
LEAST_TEXTS = 4
LEAST_DEVIATIONS = 4.0
TRAINING_DOCUMENTS = 8000
TRAINING_TERMS = 20_000_000
THRESHOLD = 0.5

_SEPARATORS = bytes(i if chr(i).isalnum() or i > 127 else 32 for i in range(256))


def terms(text: str | None) -> np.ndarray:
    """Buckets of the distinct words of a whole text, and of the stems of its longer words."""
    words = set((text or "").lower().encode().translate(_SEPARATORS).split())
    words |= {word[:STEM_BYTES] + b"*" for word in words if len(word) > STEM_BYTES}
    return np.unique((hash_words(list(words)) >> np.uint64(64 - BITS)).astype(np.uint32))


def likelihood(logit: float) -> float:
    """Log odds as a number from 0 to 1."""
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


class Machine:
    """Weights of terms and factors of their pairs.

    Each telling term has a weight of its own and a short vector; a pair of terms
    adds the inner product of their vectors, so an insult beside the name of a
    group can weigh more than both alone.
    """

    def __init__(self, seed: int = 11):
        self.bias = 0.0
        self.weights = np.zeros(1 << BITS, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (1 << BITS, FACTORS)).astype(np.float32)
        self.telling = np.zeros(1 << BITS, bool)

    def logit(self, found: np.ndarray) -> float:
        """How likely a text with these terms is toxic, as log odds."""
        return self._logit(found[self.telling[found]])

    def _logit(self, found: np.ndarray) -> float:
        factors = self.factors[found]
        total = factors.sum(axis=0)
        return self.bias + float(self.weights[found].sum() + 0.5 * (total @ total - (factors * factors).sum()))

    def fit(self, examples: list[tuple[np.ndarray, int]], seed: int = 11) -> Machine:
        """Learn by stochastic gradient descent with a rate that falls for terms already seen often."""
        texts = np.zeros((2, 1 << BITS))
        for found, label in examples:
            texts[label, found] += 1
        labels = np.bincount([label for _, label in examples], minlength=2)
        share = labels[1] / max(1, len(examples))
        among = texts.sum(axis=0)
        deviations = (texts[1] - share * among) / np.sqrt(share * (1 - share) * among + 1e-9)
        self.telling = (among >= LEAST_TEXTS) & (np.abs(deviations) >= LEAST_DEVIATIONS)
        examples = [(found[self.telling[found]], label) for found, label in examples]
        seen = np.full((1 << BITS, 1 + FACTORS), 1e-2, np.float32)
        random = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for i in random.permutation(len(examples)):
                found, label = examples[i]
                error = likelihood(self._logit(found)) - label
                factors = self.factors[found]
                slopes = np.empty((len(found), 1 + FACTORS), np.float32)
                slopes[:, 0] = error + PENALTY * self.weights[found]
                slopes[:, 1:] = error * (factors.sum(axis=0) - factors) + PENALTY * factors
                seen[found] += slopes * slopes
                moved = LEARNING_RATE * slopes / np.sqrt(seen[found])
                self.weights[found] -= moved[:, 0]
                self.factors[found] -= moved[:, 1:]
                self.bias -= 0.01 * error
        return self


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_examples(docs: DataFrame, labels: DataFrame, most: int, most_terms: int) -> list[tuple[np.ndarray, int]]:
    """Terms and labels of labelled documents that are not held out.

    At most ``most`` documents, drawn by a hash of their id, and no further ones once
    ``most_terms`` terms are reached. Workers find the terms, so no text reaches the
    driver. Documents with contradicting labels are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("high")
    )
    sample = known.where("toxic = high").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text.as_py()).tobytes() for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, pa.binary()), batch.column("toxic")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "terms", "toxic"])

    rows = texts_of(docs).join(F.broadcast(sample), "doc_id")
    rows = rows.mapInArrow(find, "doc_id long, text_hash long, terms binary, toxic int")
    examples, total = [], 0
    for row in rows.orderBy(F.xxhash64("doc_id"), "text_hash").limit(most).toLocalIterator():
        found = np.frombuffer(row["terms"], np.uint32)
        total += len(found)
        if total > most_terms:
            break
        examples.append((found, row["toxic"]))
    return examples


def score_toxicity(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_terms: int = TRAINING_TERMS
) -> DataFrame:
    """Score every whole text from 0 to 1: higher means that it is likelier toxic.

    A factorization machine learns from at most ``most`` labelled documents with
    ``most_terms`` terms in all; language, source, ids and labels are no input of a
    score. Returns one row per row of ``docs``: doc_id, held_out, score, predicted (1
    from a score of 0.5).

    A null or empty text gets the machine's bias alone; repeated rows score alike; an
    empty table gives no rows; without labels each score is 0.5; other columns are
    ignored.
    """
    machine = Machine().fit(training_examples(docs, labels, most, most_terms))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            scores = [float(likelihood(machine.logit(terms(text.as_py())))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
