"""Language of documents by a linear-chain conditional random field over their words.

Every word is labelled with a language.  Its features are the word itself, its
first and last letters, and its byte trigrams, all hashed into one weight table;
learned transitions tie neighbouring words, so a passage in another language is
labelled as such.  Forward-backward gives each word's label probabilities, and a
document takes the language with the largest mean probability.  Chains run over
64 words at a time, across all documents of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwise.llm.tables import in_batches, read_documents
from tabwise.llm.words import LOWER, Words, find_words, span_hashes, text_blocks

CHAIN_WORDS = 64
TABLE_BITS = 17
DOCS_PER_LANGUAGE = 250
"""Training uses at most so many documents of each language, chosen by a hash of their id."""
EPOCHS = 4
BLOCK_BYTES = 1 << 20
UNKNOWN = "und"
MIN_SCORE = 0.3
"""Below this mean probability no language stands out; texts that switch between two languages lie above it."""
COMMON_SHARE = 0.9
MIN_FAMILIAR = 0.5
"""Texts below this familiarity are in none of the learned languages; see ``familiarity``."""

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SPELLING = np.where(_LETTER | (np.arange(256) > 127), LOWER, 32).astype(np.uint8)


class Tagger(NamedTuple):
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    common: np.ndarray
    """By label and trigram id: whether the trigram is among those that make up most of the language's training texts."""
    usual: np.ndarray
    """Mean share of such trigrams in a training text of each language, counting only those that other texts hold too."""


def word_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Hashed ids of each word's own, prefix and suffix features."""
    starts, ends = words.starts, words.ends
    spans = [(starts, ends), (starts, np.minimum(starts + 3, ends)), (np.maximum(ends - 3, starts), ends), (np.maximum(ends - 2, starts), ends)]
    return np.stack([(span_hashes(data, a, b) * np.uint64(2 * k + 1) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for k, (a, b) in enumerate(spans)], 1)


def trigram_features(data: np.ndarray) -> np.ndarray:
    """Hashed id of the three bytes from each position on."""
    x = LOWER[data].astype(np.uint32)
    return (((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)


def emissions(tagger: Tagger, data: np.ndarray, words: Words) -> np.ndarray:
    """Score of each label for each word."""
    scores = tagger.weights[word_features(data, words)].sum(1, dtype=np.float64)
    if len(data) > 2:
        total = np.zeros((len(data) - 1, len(tagger.labels)))
        np.cumsum(tagger.weights[trigram_features(data)], 0, out=total[1:])
        scores += total[np.maximum(words.ends - 2, words.starts).clip(max=len(data) - 2)] - total[words.starts.clip(max=len(data) - 2)]
    return scores


def chain_positions(bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Place of each word in a table of chains of ``CHAIN_WORDS``, and the number of chains; none spans two texts."""
    counts = np.diff(bounds)
    chains = -(-counts // CHAIN_WORDS)
    first = (np.cumsum(chains) - chains) * CHAIN_WORDS
    return np.repeat(first - bounds[:-1], counts) + np.arange(bounds[-1]), int(chains.sum())


def marginals(scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected number of each transition, by forward-backward."""
    n = scores.shape[1]
    at, chains = chain_positions(bounds)
    table = np.ones((chains * CHAIN_WORDS, n))
    table[at] = np.exp(scores - scores.max(1, keepdims=True))
    real = np.zeros(chains * CHAIN_WORDS, bool)
    real[at] = True
    table, real = table.reshape(chains, CHAIN_WORDS, n).transpose(1, 0, 2).copy(), real.reshape(chains, CHAIN_WORDS).T
    step = np.exp(transitions)
    forward, backward = table.copy(), np.ones_like(table)
    forward[0] /= forward[0].sum(1, keepdims=True)
    for t in range(1, CHAIN_WORDS):
        forward[t] *= forward[t - 1] @ step
        forward[t] /= forward[t].sum(1, keepdims=True)
    pairs = np.zeros((n, n))
    for t in range(CHAIN_WORDS - 2, -1, -1):
        after = table[t + 1] * backward[t + 1]
        value = after @ step.T
        norm = (forward[t] * value).sum(1, keepdims=True)
        pairs += step * ((forward[t] / norm)[real[t + 1]].T @ after[real[t + 1]])
        backward[t] = np.where(real[t + 1][:, None], value / value.sum(1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    return both.transpose(1, 0, 2).reshape(-1, n)[at], pairs


def spelling_trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of letters inside the texts, and the hashed trigram around each; all but letters counts as blank."""
    spelt = _SPELLING[data]
    inner = spelt != 32
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    inner[offsets[1:][offsets[1:] > 0] - 1] = False
    at = np.flatnonzero(inner)
    return at, trigram_features(spelt)[at - 1] if len(at) else at


def common_trigrams(texts: list[str], languages: list[str], labels: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ``common`` and ``usual`` fields of a tagger."""
    common, usual = np.zeros((len(labels), 1 << TABLE_BITS), bool), np.zeros(len(labels))
    for k, label in enumerate(labels):
        found = []
        for text, language in zip(texts, languages):
            if language == label:
                data = np.frombuffer(text.encode(), np.uint8)
                found.append(spelling_trigrams(data, np.array([0, len(data)]))[1])
        counts = np.bincount(np.concatenate(found), minlength=1 << TABLE_BITS)
        order = np.argsort(-counts, kind="stable")
        before = np.cumsum(counts[order]) - counts[order]
        common[k, order[(before < COMMON_SHARE * counts.sum()) & (counts[order] > 0)]] = True
        texts_with = np.bincount(np.concatenate([np.unique(x) for x in found]), minlength=1 << TABLE_BITS)
        shares = [(common[k] & (texts_with > 1))[x].mean() for x in found if len(x)]
        usual[k] = np.mean(shares) if shares else 0
    return common, usual


def familiarity(tagger: Tagger, data: np.ndarray, offsets: np.ndarray, words: Words, labels: np.ndarray) -> np.ndarray:
    """How much of each text is spelt as in the language of its words, relative to that language's training texts.

    Unlike the label probabilities this is not shared out among the languages, so text in a language that was not
    learned scores low.  Each word is held against its own label, so texts may switch languages.  Without trigrams it is 1.
    """
    at, trigrams = spelling_trigrams(data, offsets)
    label = labels[np.searchsorted(words.starts, at, "right") - 1] if len(at) else at
    sums = [np.concatenate(([0], np.cumsum(x)))[np.searchsorted(at, offsets)] for x in (tagger.common[label, trigrams], tagger.usual[label])]
    known, expected = np.diff(sums[0]), np.diff(sums[1])
    return np.where(expected > 0, known / np.where(expected > 0, expected, 1), 1.0)


def train_tagger(texts: list[str], languages: list[str], epochs: int = EPOCHS, docs_per_step: int = 24) -> Tagger:
    """Fit the field by stochastic gradient steps; every word of a text carries the text's language."""
    labels = sorted(set(languages))
    n, rng = len(labels), np.random.default_rng(0)
    tagger = Tagger(labels, np.zeros((1 << TABLE_BITS, n), np.float32), np.zeros((n, n)), *common_trigrams(texts, languages, labels))
    squares, square_steps = np.full(tagger.weights.shape, 1e-2, np.float32), np.full((n, n), 1.0)
    for _ in range(epochs if n > 1 else 0):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), docs_per_step):
            chosen = order[first:first + docs_per_step]
            for block in text_blocks(pa.array([texts[k] for k in chosen]), BLOCK_BYTES):
                words = find_words(block.data, block.offsets)
                if not len(words.starts):
                    continue
                gold = np.repeat([labels.index(languages[k]) for k in chosen[block.first:block.last]], np.diff(words.bounds))
                found, pairs = marginals(emissions(tagger, block.data, words), tagger.transitions, words.bounds)
                error = -found
                error[np.arange(len(gold)), gold] += 1
                inner = np.maximum(words.ends - words.starts - 2, 0)
                owner = np.repeat(np.arange(len(gold)), inner)
                at = np.repeat(words.starts - (np.cumsum(inner) - inner), inner) + np.arange(inner.sum())
                ids = np.concatenate((word_features(block.data, words).ravel(), trigram_features(block.data)[at] if len(at) else at))
                rows = np.concatenate((np.repeat(np.arange(len(gold)), 4), owner))
                slope = np.stack([np.bincount(ids, error[rows, k], 1 << TABLE_BITS) for k in range(n)], 1) / len(gold)
                squares += slope**2
                tagger.weights[:] += 0.2 * slope / np.sqrt(squares)
                same = np.diff(chain_positions(words.bounds)[0]) == 1
                same &= chain_positions(words.bounds)[0][1:] % CHAIN_WORDS != 0
                seen = np.zeros((n, n))
                np.add.at(seen, (gold[:-1][same], gold[1:][same]), 1)
                slope = (seen - pairs) / len(gold)
                square_steps += slope**2
                tagger.transitions[:] += 0.2 * slope / np.sqrt(square_steps)
    return tagger


def _label(tagger: Tagger):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                words, n = find_words(block.data, block.offsets), block.last - block.first
                total, familiar = np.zeros((n, len(tagger.labels))), np.ones(n)
                if len(words.starts) and tagger.labels:
                    found, _ = marginals(emissions(tagger, block.data, words), tagger.transitions, words.bounds)
                    familiar = familiarity(tagger, block.data, block.offsets, words, found.argmax(1))
                    sums = np.vstack((np.zeros(len(tagger.labels)), np.cumsum(found, 0)))
                    total = (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)[:, None]
                letters = np.concatenate(([0], np.cumsum(_LETTER[block.data])))[block.offsets]
                lettered = np.diff(letters) > 0
                for k in np.flatnonzero(~lettered):
                    lettered[k] = any(map(str.isalpha, bytes(block.data[block.offsets[k]:block.offsets[k + 1]]).decode()))
                best = total.argmax(1) if tagger.labels else np.zeros(n, int)
                known = lettered & bool(tagger.labels)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(block.first, n) for c in batch.columns[:-1]),
                     pa.array([tagger.labels[b] if ok else UNKNOWN for b, ok in zip(best, known)], pa.string()),
                     pa.array(np.where(known, total.max(1, initial=0), 0).clip(0, 1)), pa.array(familiar)], [*batch.schema.names[:-1], "lang_pred", "score", "familiarity"])
    return label


def learn_languages(docs: DataFrame, learn_from: Column, docs_per_language: int = DOCS_PER_LANGUAGE) -> Tagger:
    """Fit a tagger on rows of ``docs`` where ``learn_from`` holds and ``lang`` is known."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
              .select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language))
    ids = [r["doc_id"] for r in chosen.select("doc_id").distinct().collect()]
    sample = docs.where(F.col("doc_id").isin(ids) & learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang").collect() if ids else []
    return train_tagger([r["text"] for r in sample], [r["lang"] for r in sample])


def predict_languages(docs: DataFrame, learn_from: Column, docs_per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every text of ``docs``, learning from rows where ``learn_from`` holds and ``lang`` is known.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the mean probability of that language over the words) and
    ``familiarity`` for every row.  Texts that are null or have no letter get ``und`` and 0, as do all texts where nothing can be learned.
    """
    tagger = learn_languages(docs, learn_from, docs_per_language)
    return in_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")),
                      _label(tagger), "doc_id bigint, lang_pred string, score double, familiarity double")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of the documents, chosen by their id, is held out of training."""
    docs = read_documents(spark, base_dir)
    return predict_languages(docs, _fold(3) != 1).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents in the learned languages; texts without letters and those in any other language go."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("familiarity", "double")
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE) & (F.col("familiarity") >= MIN_FAMILIAR)
    return in_batches(rows, _label(learn_languages(docs, F.lit(True))), schema).where(known).select("row.*")
