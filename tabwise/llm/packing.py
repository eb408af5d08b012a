"""Pack token ids into full training sequences that keep the sources in proportion.

Each source is a queue of tokens.  A deficit round-robin serves the queues: every
window grants each queue its share of the window, what integer token counts leave
open is carried on as that queue's deficit, and a queue that runs dry leaves its
share to the others.  What each queue has been served after any number of tokens
follows from arithmetic alone, so windows far apart, in different partitions,
carry the right deficits without being filled one after the other.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.tables import in_batches, read_documents, saved
from tabwise.llm.words import TextBlock, find_words, span_hashes, text_blocks

SEQUENCE_TOKENS = 4096
END_ID = 2
MIN_QUOTA = 64
"""Sources whose share of a window would be smaller are served from one queue, so there are never more than 65 queues."""
CACHED_WORDS = 1_000_000
ENCODED_BYTES = 1 << 20
"""Texts are encoded in blocks of about so many bytes; a worker needs some 40 times as much memory for a block."""
_PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
"""Letters, then signs other than an apostrophe."""
_BREAKS = np.isin(np.arange(256), [10, 32])
_WEIGHT_UNITS = 1 << 16


class WordIds:
    """Token ids of whole texts, with each different word encoded once.

    The tokenizer never joins text across blanks and line feeds and reads A-Z as a-z, so a text's ids are its words' ids.
    Words are told apart by a 64-bit hash.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.uint16 if size <= 1 << 16 else np.uint32
        self.closes = np.array([(self.tokenizer.id_to_token(k) or "").endswith("</w>") for k in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _learn(self, words: dict[int, str]) -> None:
        """Encode new words, given by hash.  Plain ones are encoded together: each run of letters or signs ends in a closing token."""
        plain, runs, ids, lengths = [], [], [], []
        for h, word in words.items():
            found = _PLAIN.fullmatch(word)
            if found and found[1].lower().isalpha():
                plain.append(h)
                runs.append(2 if found[2] else 1)
        for k in range(0, len(plain), 2000):
            together = np.array(self.tokenizer.encode(" ".join([words[h] for h in plain[k:k + 2000]]), add_special_tokens=False).ids, self.dtype)
            ends = np.flatnonzero(self.closes[together])[np.cumsum(runs[k:k + 2000]) - 1] + 1
            ids.append(together)
            lengths.append(np.diff(ends, prepend=0))
        others = words.keys() - set(plain)
        for h in others:
            ids.append(np.array(self.tokenizer.encode(words[h], add_special_tokens=False).ids, self.dtype))
            lengths.append(np.array([len(ids[-1])]))
        added = np.array([*plain, *others], np.uint64)
        order = np.argsort(added)
        at = np.searchsorted(self.known, added[order])
        self.known, self.numbers = np.insert(self.known, at, added[order]), np.insert(self.numbers, at, len(self.numbers) + order)
        self.ids = np.concatenate((self.ids, *ids))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[k]:offsets[k + 1]]``, each followed by the end id, and the number of ids of each."""
        words = find_words(data, offsets, _BREAKS)
        hashes, first, which = np.unique(span_hashes(data, words.starts, words.ends), return_index=True, return_inverse=True)
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        raw = data.tobytes()
        new = np.flatnonzero(np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, "right"))
        if len(new):
            self._learn({h: raw[a:b].decode() for h, a, b in zip(hashes[new].tolist(), words.starts[first[new]].tolist(), words.ends[first[new]].tolist())})
        number = self.numbers[np.searchsorted(self.known, hashes)][which] if len(hashes) else which
        start, count = self.starts[number], self.starts[number + 1] - self.starts[number]
        # Word by word, the ids follow one another, with one place left after each text.
        ends = np.concatenate(([0], np.cumsum(count)))
        counts = ends[words.bounds[1:]] - ends[words.bounds[:-1]] + 1
        text = np.repeat(np.arange(len(counts)), np.diff(words.bounds))
        out = np.full(int(counts.sum()), END_ID, self.dtype)
        out[np.repeat(ends[:-1] + text, count) + _ramp(count)] = self.ids[np.repeat(start, count) + _ramp(count)]
        return out, counts

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray]]:
        """``encode`` for a column of texts, block by block."""
        for block in text_blocks(texts, ENCODED_BYTES):
            yield block, *self.encode(block.data, block.offsets)


def _ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count in turn."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


@lru_cache(2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


class Schedule:
    """How a deficit round-robin deals ``sum(totals)`` tokens out to queues of ``totals`` tokens by ``weights``."""

    def __init__(self, totals: list[int], weights: list[float]) -> None:
        left, scale = np.array(totals, np.int64), max(sum(weights), 1e-300)
        units = np.array([max(1, round(w / scale * _WEIGHT_UNITS)) for w in weights], np.int64)
        self.total = int(left.sum())
        self.starts, self.served, self.units = [0], [np.zeros(len(left), np.int64)], [np.where(left > 0, units, 0)]
        while left.any():
            # The phase lasts until a queue has nothing left for its next turn.
            low, high = 0, int(left.sum())
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if (self._deal(np.array([middle]), self.units[-1])[0] <= left).all() else (low, middle - 1)
            dealt = self._deal(np.array([low]), self.units[-1])[0]
            left = left - dealt
            self.starts.append(self.starts[-1] + low)
            self.served.append(self.served[-1] + dealt)
            self.units.append(np.where(left > 0, units, 0))

    def _deal(self, tokens: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Tokens per queue of the first ``tokens`` turns; each further turn goes to exactly one queue."""
        if len(units) == 1:
            return tokens[:, None]
        half = len(units) // 2
        first = tokens * int(units[:half].sum()) // max(1, int(units.sum()))
        return np.concatenate((self._deal(first, units[:half]), self._deal(tokens - first, units[half:])), 1)

    def after(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens that each queue has been served after so many in all."""
        phase = np.searchsorted(self.starts, tokens, "right") - 1
        out = np.zeros((len(tokens), len(self.served[0])), np.int64)
        for p in np.unique(phase):
            out[phase == p] = self.served[p] + self._deal(tokens[phase == p] - self.starts[p], self.units[p])
        return out

    def pieces(self, queue: int, starts: np.ndarray, end: int, window: int) -> tuple[np.ndarray, ...]:
        """Cut the queue's adjoining documents, from ``starts`` up to ``end``, at window limits.

        Returns each piece's position in the queue, document number, length, window and offset in the window.
        """
        def last_window(position: int) -> int:
            low, high = 0, self.total // window
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if self.after(np.array([middle * window]))[0, queue] <= position else (low, middle - 1)
            return low

        edges = np.arange(last_window(int(starts[0])), last_window(end - 1) + 2) * window
        phases = np.array([x for x in self.starts if edges[0] < x < edges[-1]], np.int64)
        edges = np.unique(np.minimum(np.concatenate((edges, phases)), self.total))
        served = self.after(edges)
        own, before = served[:, queue], served[:, :queue].sum(1)
        cuts = np.unique(np.concatenate((starts, own[(own > starts[0]) & (own < end)])))
        edge = np.searchsorted(own, cuts, "right") - 1
        # The queues before this one come first between two edges.
        offset = edges[edge] % window + before[edge + 1] - before[edge] + cuts - own[edge]
        return cuts, np.searchsorted(starts, cuts, "right") - 1, np.diff(cuts, append=end), edges[edge] // window, offset


def _tokenize(path: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = _word_ids(path), TaskContext.get().partitionId(), {}
        for batch in batches:
            for block, ids, counts in words.encode_column(batch.column("text")):
                part = batch.slice(block.first, block.last - block.first)
                before = []
                for source, n in zip(part.column("source").to_pylist(), counts.tolist()):
                    before.append(seen.get(source, 0))
                    seen[source] = before[-1] + n
                ends = np.concatenate(([0], np.cumsum(counts))) * ids.itemsize
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(np.full(len(counts), task)), pa.array(before, pa.int64()),
                     pa.array(counts), packed], ["doc_id", "source", "task", "before", "doc_tokens", "ids"])
    return tokenize


_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, source string"


def _cut(schedule: Schedule, window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            queue, start, count = (batch.column(c).to_numpy() for c in ("queue", "start", "doc_tokens"))
            order = np.lexsort((start, queue))
            ids, documents, sources = batch.column("ids"), batch.column("doc_id").to_pylist(), batch.column("source").to_pylist()
            ends = start[order] + count[order]
            breaks = np.flatnonzero((np.diff(queue[order]) != 0) | (ends[:-1] != start[order][1:])) + 1
            for rows in np.split(order, breaks):
                cuts, doc, length, sequence, offset = schedule.pieces(int(queue[rows[0]]), start[rows], int(start[rows[-1]] + count[rows[-1]]), window)
                inside = cuts - start[rows][doc]
                checks, last, tokens = [], -1, None
                for d, a, n in zip(doc.tolist(), inside.tolist(), length.tolist()):
                    if d != last:
                        raw = ids[int(rows[d])].as_py()
                        last, tokens = d, np.frombuffer(raw, f"<u{len(raw) // int(count[rows[d]])}").astype("<u4")
                    checks.append(zlib.crc32(tokens[a:a + n]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([documents[rows[d]] for d in doc], pa.int64()), pa.array(inside), pa.array(length), pa.array(checks, pa.int64()),
                     pa.array(count[rows][doc]), pa.array(sequence), pa.array(offset), pa.array([sources[rows[d]] for d in doc], pa.string())],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])
    return cut


def pack_sequences(docs: DataFrame, tokenizer_path: str, shares: Mapping[str, float] | None = None, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``source`` is optional.  ``shares`` are the sources' target proportions;
    by default each source keeps its share of all tokens.  A source without a target comes last.  Null and empty
    texts give their end token alone.  Rows that repeat are packed as often as they occur.  Only the last sequence
    can be short.  Returns one row per piece.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), source.alias("source"), F.col("text").cast("string").alias("text"))
    tokens = saved(in_batches(rows, _tokenize(tokenizer_path), "doc_id bigint, source string, task bigint, before bigint, doc_tokens bigint, ids binary"))
    per_task = saved(tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n")))
    total = per_task.agg(F.sum("n")).first()[0] or 0
    if shares is None:
        own_queue = F.col("n") * window >= total * MIN_QUOTA
    else:
        own_queue = F.col("source").isin([s for s, share in shares.items() if share * window >= sum(shares.values()) * MIN_QUOTA])
    large = per_task.groupBy("source").agg(F.sum("n").alias("n")).where(own_queue).orderBy("source").collect()
    names = [r["source"] for r in large]
    totals = [r["n"] for r in large] + [total - sum(r["n"] for r in large)]
    weights = totals if shares is None else [shares.get(s, 0.0) for s in [*names, ""]]
    queue = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("source")) - 1, F.lit(0)) if names else F.lit(-1)
    queue = F.when(queue < 0, len(names)).otherwise(queue).cast("bigint")

    # A document starts after the earlier tasks' tokens of its queue and the earlier sources' of its own task.
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = per_task.withColumn("queue", queue)
    tasks = placed.groupBy("queue", "task").agg(F.sum("n").alias("n"))
    tasks = tasks.select("queue", "task", F.coalesce(F.sum("n").over(earlier("queue").orderBy("task")), F.lit(0)).alias("tasks_before"))
    places = (placed.withColumn("sources_before", F.coalesce(F.sum("n").over(earlier("queue", "task").orderBy("source")), F.lit(0)))
              .join(tasks, ["queue", "task"]).select("source", "task", "queue", (F.col("tasks_before") + F.col("sources_before")).alias("first")))
    ready = tokens.join(places, ["source", "task"]).select("doc_id", "source", "queue", (F.col("first") + F.col("before")).alias("start"), "doc_tokens", "ids")
    return in_batches(ready, _cut(Schedule(totals, weights), window), _PIECES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each source in proportion to its size."""
    return pack_for_training(spark, read_documents(spark, base_dir), base_dir)


def pack_for_training(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
