"""Toxicity of documents by a linear classifier over character n-grams with naive Bayes weighting.

An n-gram counts as present or absent in a text.  Its feature is scaled by the log
ratio of how common it is in toxic and in clean texts, so a logistic regression starts
from what naive Bayes knows and only corrects it.  N-grams are byte runs with A-Z as
a-z and white space as blanks, hashed into one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions.hashing import hash_uniform
from tabwise.llm.tables import in_batches, read_documents, saved
from tabwise.llm.words import LOWER, text_blocks
from tabwise.sources.tables import table_path

TABLE_BITS = 20
LENGTHS = (3, 4, 5, 6)
DOCS_PER_CLASS = 4000
"""Training uses about so many documents of each class, or all if there are fewer, chosen by a hash of their id."""
FEATURES = 1000
"""So many n-grams are kept: those whose log ratio exceeds its standard error most."""
PENALTY = 3.0
STEPS = 20
THRESHOLD = 0.7
BLOCK_BYTES = 1 << 20

_LETTER = LOWER.copy()
_LETTER[9:14] = 32


class Scorer(NamedTuple):
    """``place`` gives the number of each hashed n-gram among the kept ones, or -1; ``weights`` belong to those."""

    place: np.ndarray
    weights: np.ndarray
    intercept: float


def present_ngrams(data: np.ndarray, offsets: np.ndarray, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed n-gram of every different n-gram in each text; with ``place``, only of those that are kept."""
    spelt, texts, found = _LETTER[data].astype(np.uint32), [], []
    value = np.zeros(len(spelt), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if n > len(spelt):
            break
        value = value[:len(spelt) - n + 1] * np.uint32(0x01000193) + spelt[n - 1:]
        if n in LENGTHS:
            hashed = (value ^ value >> np.uint32(15)) * np.uint32(0x9E3779B1 + 2 * n) >> np.uint32(32 - TABLE_BITS)
            at = np.arange(len(hashed)) if place is None else np.flatnonzero(place[hashed] >= 0)
            text = np.searchsorted(offsets, at, "right") - 1
            inside = at + n <= offsets[text + 1]
            texts.append(text[inside])
            found.append(hashed[at[inside]])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = np.unique(np.concatenate(texts) << TABLE_BITS | np.concatenate(found).astype(np.int64))
    return both >> TABLE_BITS, both & (1 << TABLE_BITS) - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text"), BLOCK_BYTES):
            text, ngram = present_ngrams(block.data, block.offsets)
            for k in (0, 1):
                counts[k] += np.bincount(ngram[toxic[block.first + text] == k], minlength=1 << TABLE_BITS)
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["ngram", "clean", "toxic"])


def _kept_ngrams(place: np.ndarray):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                n = block.last - block.first
                text, ngram = present_ngrams(block.data, block.offsets, place)
                bounds = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(block.first, n), pa.ListArray.from_arrays(bounds, place[ngram])], ["toxic", "ngrams"])
    return keep


def fit_logistic(texts: np.ndarray, features: np.ndarray, scale: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on features ``scale[j]`` of the (text, feature) pairs.

    Minimises the summed log loss plus half the squared weights times ``PENALTY`` by Newton steps.
    """
    table = np.zeros((len(toxic), len(scale) + 1))
    table[:, -1] = 1
    table[texts, features] = scale[features]
    penalty, weights = np.full(len(scale) + 1, PENALTY), np.zeros(len(scale) + 1)
    penalty[-1] = 1e-3
    for _ in range(STEPS):
        found = 1 / (1 + np.exp(-(table @ weights)))
        slope = table.T @ (toxic - found) - penalty * weights
        curve = (table * np.maximum(found * (1 - found), 1e-4)[:, None]).T @ table
        weights = weights + np.linalg.solve(curve + np.diag(penalty), slope)
        if np.abs(slope).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, docs_per_class: int = DOCS_PER_CLASS) -> Scorer:
    """Fit a scorer on documents whose ``toxic`` label is 0 or 1 and for which ``learn_from`` holds.

    A document with both labels counts as toxic.  Texts stay on the executors; the driver gets the counts of hashed n-grams
    and the kept ones in each training text.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & learn_from)
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    known = saved(known)
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.coalesce(*(F.when(F.col("toxic") == k, docs_per_class / n) for k, n in sizes.items()), F.lit(0.0))
    chosen = known.where(hash_uniform(0, "toxicity", "doc_id") < share)
    # The table of chosen ids holds two classes of bounded size, so it may be sent to every executor.
    sample = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("toxic", "text"))
    counts = (in_batches(sample, _count, "ngram bigint, clean bigint, toxic bigint")
              .groupBy("ngram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    ngram, clean, toxic = (counts.column(k).to_numpy().astype(np.int64) for k in range(3))
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    place, ratio = np.full(1 << TABLE_BITS, -1, np.int32), np.zeros(0)
    if len(n) == 2:
        ratio = np.log((toxic + 1) / (n[1] + 2)) - np.log((clean + 1) / (n[0] + 2))
        best = np.lexsort((ngram, -np.abs(ratio) / np.sqrt(1 / (toxic + 1) + 1 / (clean + 1))))[:FEATURES]
        place[ngram[best]], ratio = np.arange(len(best)), ratio[best]
    if not n:
        return Scorer(place, ratio, 0.0)
    rows = in_batches(sample, _kept_ngrams(place), "toxic int, ngrams array<int>").toArrow().combine_chunks()
    lists = rows.column("ngrams").combine_chunks()
    weights, intercept = fit_logistic(np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(),
                                      ratio, rows.column("toxic").to_numpy())
    return Scorer(place, weights * ratio, intercept)


def _score(scorer: Scorer):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                n = block.last - block.first
                text, ngram = present_ngrams(block.data, block.offsets, scorer.place)
                total = scorer.intercept + np.bincount(text, scorer.weights[scorer.place[ngram]], n)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, n), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, docs_per_class: int = DOCS_PER_CLASS) -> DataFrame:
    """Probability that each text is toxic, learned from the ``labels`` rows for which ``learn_from`` holds.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``.  Returns ``doc_id`` and ``score`` for every row,
    repeated and missing ids included.  A null or empty text has no n-grams and gets the score of the intercept alone.  Where only one
    class is known the score is close to it for all texts, and 0.5 where nothing can be learned.
    """
    scorer = learn_toxicity(docs, labels, learn_from, docs_per_class)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return in_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), _score(scorer), f"doc_id {id_type}, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, chosen by their id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity_scores(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
