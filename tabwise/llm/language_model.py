"""Log-probabilities of texts under a small causal self-attention model.

The model reads words as subword ids, the hashed first and last three letters, and
predicts the class of the next word: its ending.  Within a class, a word's probability
comes from its count in all training documents.  Texts are scored in windows of 64
words, of which the first 32 are context only, so each word is scored once and sees at
least the 32 words before it.

The model learns from all training documents.  A few of them give it a start; from there
every group of documents fits weights of its own, and their mean is the model.

Counts of words travel between documents and a table that is split by word hash.  No
task holds the whole vocabulary: a group of documents asks for the words that it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.functions.memory import reuse_memory
from tabwise.llm.tables import in_batches, read_documents, runs, saved
from tabwise.llm.words import Words, find_words, span_hashes, text_blocks

SUBWORD_IDS = 4096
OWN_ENDINGS = 160
CLASSES = 192
END_CLASS = CLASSES - 1
WIDTH = 32
SCORED = 32
WINDOW = 64
DOCS_PER_GROUP = 4000
SUMS = 8
START_DOCS = 500
"""So many training documents give the weights from which the groups of all training documents go on."""


class Model(NamedTuple):
    classes: np.ndarray
    weights: dict[str, np.ndarray]


def subwords(data: np.ndarray, words: Words) -> np.ndarray:
    """Ids of each word's first and last three bytes, above 0."""
    spans = ((words.starts, np.minimum(words.starts + 3, words.ends)), (np.maximum(words.ends - 3, words.starts), words.ends))
    return np.stack([1 + (span_hashes(data, a, b) % np.uint64(SUBWORD_IDS - 1)).astype(np.int64) for a, b in spans], 1)


def windows(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs of all texts, each led by id 0; the input positions of each window (-1: none); and the text of each window.

    Input p of a text is followed by its word p, or by the end.
    """
    n = len(bounds) - 1
    starts = bounds + np.arange(n + 1)
    inputs = np.zeros((starts[-1], 2), np.int64)
    inputs[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(bounds)) + 1] = ids
    per_text = -(-np.diff(starts) // SCORED)
    text = np.repeat(np.arange(n), per_text)
    first = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * SCORED
    at = first[:, None] + np.arange(SCORED - WINDOW, SCORED)
    return inputs, np.where((at >= starts[text][:, None]) & (at < starts[text + 1][:, None]), at, -1), text


_DISTANCE = np.arange(WINDOW - SCORED, WINDOW)[:, None] - np.arange(WINDOW)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``x @ matrix`` as one product instead of one for each window."""
    return (np.ascontiguousarray(x).reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _logits(w: dict[str, np.ndarray], tokens: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
    """Class scores after the last 32 positions of each window, at most 0 and not yet adding up to 1, and what the gradient needs."""
    x = np.take(w["first"], tokens[..., 0], 0) + np.take(w["last"], tokens[..., 1], 0)
    own = x[:, -SCORED:]
    q, k, v = _times(own, w["query"]), _times(x, w["key"]), _times(x, w["value"])
    attention = q @ k.transpose(0, 2, 1)
    attention += np.where(_DISTANCE >= 0, w["distance"][np.maximum(_DISTANCE, 0)], np.float32(-1e9))
    padded = np.flatnonzero(~real.all(1))
    attention[padded] += np.where(real[padded, None, :], np.float32(0), np.float32(-1e9))
    attention -= attention.max(2, keepdims=True)
    np.exp(attention, out=attention)
    attention /= attention.sum(2, keepdims=True)
    hidden = attention @ v
    hidden += _times(own, w["own"])
    hidden += w["shift"]
    np.maximum(hidden, 0, out=hidden)
    logits = _times(hidden, w["out"])
    logits += w["bias"]
    logits -= logits.max(2, keepdims=True)
    return logits, x, q, k, v, attention, hidden


def attend(w: dict[str, np.ndarray], tokens: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, ...]:
    """Class log-probabilities after the last 32 positions of each window, and what they come from."""
    logits, *rest = _logits(w, tokens, real)
    logits -= np.log(np.exp(logits).sum(2, keepdims=True))
    return logits, *rest


def _summed(at: np.ndarray, rows: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Sum of the ``rows`` that belong to each row of a table like ``like``."""
    sums, width = np.zeros_like(like), like.shape[1]
    np.add.at(sums.reshape(-1), (at[:, None] * width + np.arange(width)).ravel(), rows.ravel())
    return sums


def gradient(w: dict[str, np.ndarray], tokens: np.ndarray, real: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Slope of the mean log-probability of ``targets`` (-1: not scored)."""
    d_logits, x, q, k, v, attention, hidden = _logits(w, tokens, real)
    scored = targets >= 0
    np.exp(d_logits, out=d_logits)
    part = scored / np.float32(max(1, scored.sum()))
    d_logits *= (-part / d_logits.sum(2))[..., None]
    at = np.nonzero(scored)
    d_logits[(*at, targets[at])] += part[at]
    d_hidden = _times(d_logits, w["out"].T) * (hidden > 0)
    d_attention = d_hidden @ v.transpose(0, 2, 1)
    d_scores = attention * (d_attention - (d_attention * attention).sum(2, keepdims=True))
    d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_hidden
    d_x = _times(d_k, w["key"].T) + _times(d_v, w["value"].T)
    d_x[:, -SCORED:] += _times(d_q, w["query"].T) + _times(d_hidden, w["own"].T)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    own = x[:, -SCORED:]
    out = {"out": flat(hidden).T @ flat(d_logits), "bias": flat(d_logits).sum(0), "shift": flat(d_hidden).sum(0), "own": flat(own).T @ flat(d_hidden),
           "query": flat(own).T @ flat(d_q), "key": flat(x).T @ flat(d_k), "value": flat(x).T @ flat(d_v),
           "distance": np.bincount(np.maximum(_DISTANCE, 0).ravel(), d_scores.sum(0).ravel(), WINDOW).astype(np.float32)}
    for c, name in enumerate(("first", "last")):
        out[name] = _summed(tokens[..., c].ravel(), flat(d_x), w[name])
    return out


def new_model(endings: np.ndarray) -> Model:
    """A model that has learned nothing; the most frequent endings, by their counts, get classes of their own."""
    rng = np.random.default_rng(0)
    classes = OWN_ENDINGS + np.arange(SUBWORD_IDS) % (END_CLASS - OWN_ENDINGS)
    classes[np.argsort(-endings, kind="stable")[:OWN_ENDINGS]] = np.arange(OWN_ENDINGS)
    shape = {"first": (SUBWORD_IDS, WIDTH), "last": (SUBWORD_IDS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
             "own": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "shift": (WIDTH,), "bias": (CLASSES,), "distance": (WINDOW,)}
    return Model(classes, {k: (rng.standard_normal(s) * (0.3 if len(s) > 1 else 0) / (1 if s[0] == SUBWORD_IDS else np.sqrt(WIDTH) / 3)).astype(np.float32)
                           for k, s in shape.items()})


def fit_model(texts: list[str] | pa.Array, epochs: int = 3, batch: int = 64, start: Model | None = None) -> Model:
    """Fit the attention weights by Adam, from those of ``start`` where it is given."""
    reuse_memory()
    rng = np.random.default_rng(0)
    blocks = []
    for block in text_blocks(pa.array(texts, pa.string()) if isinstance(texts, list) else texts):
        words = find_words(block.data, block.offsets)
        blocks.append((subwords(block.data, words), words.bounds))
    classes, w = start or new_model(np.bincount(np.concatenate([ids[:, 1] for ids, _ in blocks] or [np.zeros(0, int)]), minlength=SUBWORD_IDS))
    w = dict(w)
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(epochs):
        for ids, bounds in blocks:
            inputs, at, text = windows(ids, bounds)
            following = np.full(len(inputs), END_CLASS)
            following[np.flatnonzero(np.isin(np.arange(len(inputs)), bounds[1:] + np.arange(len(bounds) - 1), invert=True))] = classes[ids[:, 1]]
            order = rng.permutation(len(at))
            for first in range(0, len(order), batch):
                chosen = at[order[first:first + batch]]
                slope = gradient(w, inputs[chosen], chosen >= 0, np.where(chosen >= 0, following[chosen], -1)[:, -SCORED:])
                step += 1
                for name, g in slope.items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g**2
                    w[name] = (w[name] + 0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Model(classes, w)


def class_scores(model: Model, ids: np.ndarray, bounds: np.ndarray, windows_at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Natural log-probability of each word's class, and of each text's end, given the words before."""
    reuse_memory()
    inputs, at, _ = windows(ids, bounds)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    following = np.full(len(inputs), END_CLASS)
    is_word = np.ones(len(inputs), bool)
    is_word[ends] = False
    following[is_word] = model.classes[ids[:, 1]]
    found = np.zeros(len(inputs))
    for first in range(0, len(at), windows_at_once):
        chosen = at[first:first + windows_at_once]
        logits = _logits(model.weights, inputs[chosen], chosen >= 0)[0]
        scored = chosen[:, -SCORED:]
        rows = np.nonzero(scored >= 0)
        own = logits[(*rows, following[scored[rows]])]
        found[scored[rows]] = own - np.log(np.exp(logits, out=logits).sum(2)[rows])
    return found[is_word], found[ends]


def _fit(start: Model, epochs: int, batch: int):
    """The weights that each group of documents arrives at from ``start``, times its number of texts."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "part"):
            weights = fit_model(table["text"].combine_chunks(), epochs, batch, start).weights
            values = np.concatenate([w.ravel() for w in weights.values()]).astype(np.float64) * len(table)
            yield pa.RecordBatch.from_arrays([table["part"][:1].combine_chunks(), pa.array([len(table)]), pa.array([values.tobytes()])], ["part", "texts", "weights"])
    return fit


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, total = 0, None
    for batch in batches:
        for n, part in zip(batch.column("texts").to_pylist(), batch.column("weights")):
            own = np.frombuffer(part.as_buffer())
            texts, total = texts + n, own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([texts]), pa.array([total.tobytes()])], ["part", "texts", "weights"])


def learned(start: Model, docs: DataFrame, epochs: int = 1, batch: int = 256) -> Model:
    """The mean of the models that the groups (``part``) of ``docs`` fit from ``start``; only sums of weights reach the driver."""
    schema = "part bigint, texts bigint, weights binary"
    ordered = docs.select("part", "text").repartition("part").sortWithinPartitions("part", F.xxhash64("text"))
    sums = in_batches(in_batches(ordered, _fit(start, epochs, batch), schema).repartition(SUMS, "part"), _add_up, schema).collect()
    if not sums:
        return start
    mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["texts"] for r in sums)
    parts = np.split(mean.astype(np.float32), np.cumsum([w.size for w in start.weights.values()])[:-1])
    return Model(start.classes, {name: part.reshape(w.shape) for part, (name, w) in zip(parts, start.weights.items())})


def _ask(slots: int):
    """The distinct words of each group of documents with their training counts, by slot of the count table."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "part"):
            hashes, endings, learn_each = [], [], []
            for batch in table.combine_chunks().to_batches():
                learn = batch.column("learn").to_numpy(zero_copy_only=False)
                for block in text_blocks(batch.column("text")):
                    words = find_words(block.data, block.offsets)
                    hashes.append(span_hashes(block.data, words.starts, words.ends))
                    endings.append(subwords(block.data, words)[:, 1])
                    learn_each.append(np.repeat(learn[block.first:block.last], np.diff(words.bounds)))
            word, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            counts, ending = np.bincount(at, np.concatenate(learn_each), len(word)).astype(np.int64), np.concatenate(endings)[first].astype(np.uint16)
            slot = (word % np.uint64(slots)).astype(np.int64)
            for s in np.unique(slot):
                mine = slot == s
                yield pa.RecordBatch.from_arrays([pa.array([int(s)]), pa.array([table["part"][0].as_py()]), *(pa.array([x[mine].tobytes()]) for x in (word, counts, ending))],
                                                 ["slot", "part", "words", "counts", "endings"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Total counts of one slot's words for each group that asked, and once for the slot its totals by ending."""
    words, counts, endings = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("words", np.uint64), ("counts", np.int64), ("endings", np.uint16)))
    _, first, at = np.unique(words, return_index=True, return_inverse=True)
    total = np.bincount(at, counts).astype(np.int64)
    cuts = np.cumsum([len(x) // 8 for x in table["words"].to_pylist()])[:-1]
    ending = endings[first]
    by_ending = [np.bincount(ending, total, SUBWORD_IDS).astype(np.int64).tolist(), np.bincount(ending[total > 0], minlength=SUBWORD_IDS).tolist()]
    n = len(table)
    return pa.table({"slot": table["slot"], "part": table["part"], "totals": pa.array([x.tobytes() for x in np.split(total[at], cuts)]),
                     "ending_tokens": pa.array([by_ending[0], *[None] * (n - 1)], pa.list_(pa.int64())), "ending_words": pa.array([by_ending[1], *[None] * (n - 1)], pa.list_(pa.int64()))})


def _score(model: Model, slots: int, class_tokens: np.ndarray, class_words: np.ndarray, texts: int):
    """Scores of one group of documents, given the answers to its words."""
    tokens, distinct = int(class_tokens.sum()) + texts, int(class_words.sum()) + (texts > 0)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        batches, hashes = docs.combine_chunks().to_batches(), []
        blocks = [(batch, block, find_words(block.data, block.offsets)) for batch in batches for block in text_blocks(batch.column("text"))]
        hashes = [span_hashes(block.data, words.starts, words.ends) for _, block, words in blocks]
        word, at = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_inverse=True)
        total, slot = np.zeros(len(word), np.int64), (word % np.uint64(slots)).astype(np.int64)
        for s, reply in zip(answers["slot"].to_pylist(), answers["totals"].to_pylist()):
            total[slot == s] = np.frombuffer(reply, np.int64)
        counts, done, out = total[at], 0, []
        for batch, block, words in blocks:
            n, c = block.last - block.first, counts[done:done + len(words.starts)]
            done += len(c)
            ids = subwords(block.data, words)
            kind = model.classes[ids[:, 1]]
            inner, ends = class_scores(model, ids, words.bounds)
            per_text = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[words.bounds])
            base = per_text(np.log10((c + 1) / (tokens + distinct + 1))) + np.log10((texts + 1) / (tokens + distinct + 1))
            own = per_text(inner + np.log((c + 1) / (class_tokens + class_words + 1)[kind])) + ends
            out.append(pa.table({"doc_id": batch.column("doc_id").slice(block.first, n), "n_tokens": np.diff(words.bounds) + 1,
                                 "n_known": per_text(c > 0).round().astype(np.int64) + int(texts > 0), "train_tokens": np.full(n, tokens), "base_score": base, "score": own / np.log(10)}))
        return pa.concat_tables(out)
    return score


def score_texts(docs: DataFrame, learn_from: Column, start_docs: int = START_DOCS) -> DataFrame:
    """Score every text of ``docs`` with a model learned from the rows where ``learn_from`` holds.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has its end alone.  Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (each token by
    its smoothed frequency) and ``score``, both as log10 of the text's probability.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    counted = rows.agg(F.count("*").alias("n"), F.sum(F.col("learn").cast("bigint")).alias("learn")).first()

    parts = max(1, -(-counted["n"] // DOCS_PER_GROUP))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).cast("bigint"))
    asked = in_batches(rows.repartition("part").sortWithinPartitions("part"), _ask(parts), "slot bigint, part bigint, words binary, counts binary, endings binary")
    answers = saved(asked.groupBy("slot").applyInArrow(_answer, "slot bigint, part bigint, totals binary, ending_tokens array<bigint>, ending_words array<bigint>"))

    def by_ending(column: str) -> np.ndarray:
        sums = np.zeros(SUBWORD_IDS, np.int64)
        for r in answers.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            sums[r["pos"]] = r["n"]
        return sums

    tokens, words = by_ending("ending_tokens"), by_ending("ending_words")
    known, model = rows.where("learn"), new_model(tokens)
    first = [r[0] for r in known.select(F.xxhash64("doc_id", "text").alias("h")).orderBy("h").limit(start_docs).collect()]
    if first:
        few = known.where(F.xxhash64("doc_id", "text") <= first[-1]).orderBy(F.xxhash64("doc_id", "text")).limit(start_docs)
        model = learned(learned(model, few.withColumn("part", F.lit(0).cast("bigint")), 3, 64), known)

    by_class = lambda x: np.bincount(model.classes, x, CLASSES).astype(np.int64)
    score = _score(model, parts, by_class(tokens), by_class(words), counted["learn"] or 0)
    return (rows.select("part", "doc_id", "text").groupBy("part").cogroup(answers.select("part", "slot", "totals").groupBy("part"))
            .applyInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a seventh of them, chosen by their id, is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return (score_texts(read_documents(spark, base_dir), fold != 2)
            .select("doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
