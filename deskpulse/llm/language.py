"""Language identification by Bayesian fusion of text, declared language, address suffix and host."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import character_ngrams, code_points, stored

LANGUAGES = ("de", "en", "es", "fr")
OTHER = "other"
NGRAM = 3
BITS = 15
# Neighbouring character trigrams overlap, so each counts as a third of an independent observation.
TEXT_WEIGHT = 1 / NGRAM
PSEUDO_RECORDS = 10.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each character of the basic plane whether it is a letter; all others count as one."""
    return np.array([chr(i).isalpha() for i in range(0x10000)] + [True])


def letter_trigrams(text: str | None) -> np.ndarray:
    """Buckets of the lower-cased trigrams around each letter; other characters count as a space."""
    characters = code_points(f" {(text or '').lower()} ")
    letters = _letters()[np.minimum(characters, 0x10000)]
    characters = np.where(letters, characters, 32).astype(np.uint32)
    return character_ngrams(characters, NGRAM, BITS)[letters[1:-1]]


def primary_language(declared: Column) -> Column:
    """``de`` for ``DE``, ``de-AT`` or ``de_CH``; null for a language that is not identified here."""
    tag = F.lower(F.trim(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1)))
    return F.when(tag.isin(*LANGUAGES), tag)


def trigram_counts(records: DataFrame) -> np.ndarray:
    """Trigram counts of all texts by their declared language: one row per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(LANGUAGES), 1 << BITS), np.int64)
        for batch in batches:
            for text, declared in zip(batch.column("text"), batch.column("declared").to_pylist(), strict=True):
                found[LANGUAGES.index(declared)] += np.bincount(letter_trigrams(text.as_py()), minlength=1 << BITS)
        rows, buckets = np.nonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.astype(np.int32)), pa.array(buckets.astype(np.int32)), pa.array(found[rows, buckets])],
            names=["language", "bucket", "n"],
        )

    declared = records.where("declared IS NOT NULL").select("text", "declared")
    sums = declared.mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = np.zeros((len(LANGUAGES), 1 << BITS))
    rows = sums.toArrow()
    table[rows["language"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return table


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities: a column per language and, last, an even one for any other."""
    smooth = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * counts.shape[1])
    even = np.full((1, counts.shape[1]), 1 / counts.shape[1])
    # a language without any text must not pass for the even model
    smooth[counts.sum(axis=1) == 0] /= 2
    return np.log(np.concatenate([smooth, even])).T.astype(np.float32)


def text_scores(texts: pa.Array, table: np.ndarray) -> tuple[list[int], list[list[float]]]:
    """Number of letters and log likelihoods of each text; the trigrams of only one text are held at a time."""
    letters, scores = [], []
    for text in texts:
        trigrams = letter_trigrams(text.as_py())
        letters.append(len(trigrams))
        scores.append((table[trigrams].sum(axis=0, dtype=float) * TEXT_WEIGHT).tolist())
    return letters, scores


def score_texts(records: DataFrame, table: np.ndarray) -> DataFrame:
    """Replace each text by its number of letters and its log likelihood in each language."""
    shared = records.sparkSession.sparkContext.broadcast(table)
    kept = [name for name in records.columns if name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, scores = text_scores(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in kept]
                + [pa.array(letters, pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                names=[*kept, "letters", "text_scores"],
            )

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in records.schema if field.name != "text")
    return records.mapInArrow(score, f"{schema}, letters long, text_scores array<double>")


def _counts(classes: tuple[str, ...]) -> list[Column]:
    return [F.sum((F.col("text_language") == name).cast("double")).alias(f"n_{name}") for name in classes]


def _smoothed(level: str, above: str) -> Column:
    """Shares of the languages at one level, smoothed with those of the level above."""
    total = F.aggregate(level, F.lit(0.0), lambda a, x: a + x) + PSEUDO_RECORDS
    return F.coalesce(F.zip_with(level, above, lambda n, p: (n + PSEUDO_RECORDS * p) / total), F.col(above))


def identify_languages(records: DataFrame) -> DataFrame:
    """Name the language of each record from all its evidence.

    ``records`` has the columns text, declared (language of the markup or
    metadata), suffix (last part of the address, such as ``fr``), domain and host
    besides any number of id columns. Texts give a likelihood under letter trigram
    counts of all records, grouped by declared language. From what the texts alone
    say, grouped aggregation learns how declared languages and address suffixes
    depend on the language, and how common each language is on a host; hosts with
    few records lean on their domain, and domains on the whole corpus. The language
    with the largest posterior wins; an even trigram model stands for all others.

    Returns the id columns, declared, language (null without letters), confidence
    and accepted: false for a record without letters or in another language. Any
    evidence may be null and then says nothing; repeated rows are judged alike; an
    empty table gives no rows.
    """
    classes = (*LANGUAGES, OTHER)
    ids = [name for name in records.columns if name not in ("text", "declared", "suffix", "domain", "host")]
    records = records.withColumn("declared", primary_language(F.col("declared")))
    table = log_likelihoods(trigram_counts(records))
    scored = score_texts(records, table)
    best = F.array_position("text_scores", F.array_max("text_scores")).cast("int")
    scored = stored(
        scored.withColumn("text_language", F.when(F.col("letters") > 0, F.element_at(F.array(*map(F.lit, classes)), best))),
        "languages",
    )
    known = scored.where("text_language IS NOT NULL")
    totals = known.agg(*_counts(classes)).first()
    sums = [float(value or 0) + 1 for value in totals]
    overall = F.array(*[F.lit(value / sum(sums)) for value in sums])

    def shares(level: str) -> DataFrame:
        counts = known.where(F.col(level).isNotNull()).groupBy(level).agg(*_counts(classes))
        return counts.select(level, F.array(*[f"n_{name}" for name in classes]).alias(f"{level}_n"))

    def evidence(level: str) -> Column:
        """log P(value | language), up to a constant: its languages' shares against the overall ones."""
        rise = F.zip_with(_smoothed(f"{level}_n", "overall"), "overall", lambda p, q: F.log(p / q))
        return F.when(F.col(level).isNotNull(), rise).otherwise(F.transform("overall", lambda _: F.lit(0.0)))

    joined = scored.withColumn("overall", overall)
    for level in ("declared", "suffix", "domain", "host"):
        joined = joined.join(shares(level), level, "left")
    joined = joined.withColumn("domain_share", _smoothed("domain_n", "overall")).withColumn(
        "prior", _smoothed("host_n", "domain_share")
    )
    total = F.zip_with("text_scores", F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b)
    for level in ("declared", "suffix"):
        total = F.zip_with(total, evidence(level), lambda a, b: a + b)
    judged = joined.withColumn("scores", total).withColumn("top", F.array_max("scores"))
    winner = F.element_at(F.array(*map(F.lit, classes)), F.array_position("scores", F.col("top")).cast("int"))
    mass = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return judged.select(
        *ids,
        "declared",
        F.when(F.col("letters") > 0, winner).alias("language"),
        F.when(F.col("letters") > 0, 1 / mass).otherwise(0.0).alias("confidence"),
        ((F.col("letters") > 0) & (winner != OTHER)).alias("accepted"),
    )


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: their source is the host; they have no address."""
    none = F.lit(None).cast("string")
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
        docs["text"],
        docs["lang"].alias("declared"),
        none.alias("suffix"),
        none.alias("domain"),
        docs["source"].alias("host"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records: text without scripts, styles and markup, the markup's language and the address."""
    host = F.lower(F.regexp_extract(pages["url"], r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.when(host != "", host)
    text = F.regexp_replace(pages["html"], r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        text.alias("text"),
        F.regexp_extract(pages["html"], r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        host.alias("host"),
    )
