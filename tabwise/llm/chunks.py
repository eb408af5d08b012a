"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the last 32 bytes of the text; a chunk ends where its top
bits are zero.  Cuts depend on the bytes nearby only, so an insertion moves the
cuts around it and no others.  Of equal chunks the first in document order stays.
Runs of repeated chunks go from the text once they are long enough to be a copied
passage; single short chunks that recur by chance stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwise.llm.tables import in_batches, one_row_each, read_documents, with_parts
from tabwise.llm.words import mix, span_hashes, text_blocks

WINDOW_BYTES = 32
CUT_BITS = 5
MIN_CHUNK = 16
MAX_CHUNK = 256
MIN_PASSAGE = 100
"""Bytes that neighbouring repeated chunks must span together to count as a copied passage."""

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256).astype(np.uint32)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts start; every text starts one."""
    rolled, width = _GEAR[data], 1
    while width < WINDOW_BYTES:
        rolled[width:] += rolled[:-width].copy() << np.uint32(width)
        width *= 2
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1
    first = offsets[np.searchsorted(offsets, cuts - 1, "right") - 1]
    cuts = cuts[cuts - first >= WINDOW_BYTES]
    cuts = cuts[np.diff(cuts, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    starts = np.unique(np.concatenate((offsets[:-1], cuts)))
    starts = starts[starts < len(data)]
    pieces = -(-np.diff(starts, append=len(data)) // MAX_CHUNK)
    return np.repeat(starts, pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * MAX_CHUNK


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, parts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "part"))
        for block in text_blocks(batch.column("text")):
            starts = chunk_starts(block.data, block.offsets)
            ends = np.append(starts[1:], len(block.data))
            doc = np.searchsorted(block.offsets, starts, "right") - 1
            digests = span_hashes(block.data, starts, ends, fold_case=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(digests).view(np.int64)), pa.array(ids[block.first + doc].astype(np.int64)), pa.array(parts[block.first + doc]),
                 pa.array((starts - block.offsets[doc]).astype(np.int64)), pa.array((ends - starts).astype(np.int32))], ["digest", "doc_id", "part", "start", "length"])


def cut_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, min_bytes: int = 1) -> tuple[bytes, int]:
    """``data`` without the joined spans of at least ``min_bytes``, and how many those are; ``starts`` ascend."""
    if not len(starts):
        return data, 0
    starts, reach = np.maximum(starts, 0), np.minimum(np.maximum.accumulate(ends), len(data))
    new = np.append(True, starts[1:] > reach[:-1])
    first, last = starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
    wide = last - first >= min_bytes
    first, last = first[wide].tolist(), last[wide].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)])), len(first)


def _without_spans(min_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                data = (text or "").encode()
                pairs = np.array([(s["start"], s["end"]) for s in spans.as_py() or ()], np.int64).reshape(-1, 2)
                kept, n = cut_spans(data, pairs[:, 0], pairs[:, 1], min_bytes)
                rows.append((len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])
    return cut


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Cut byte ranges (``doc_id``, ``part``, ``start``, ``end``) out of ``docs``.

    Returns the columns of ``docs`` but ``part`` and ``text``, and ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` of the remaining bytes, and them as ``text``; a character that was cut in two is left out of the text.
    """
    per_text = spans.groupBy("doc_id", "part").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    others = F.struct(*[c for c in docs.columns if c not in ("part", "text")]).alias("row")
    rows = docs.select("doc_id", "part", "text", others).join(per_text, ["doc_id", "part"], "left").select("row", "text", "spans")
    schema = StructType([rows.schema["row"]])
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string"), ("text", "string")):
        schema.add(name, kind)
    return in_batches(rows, _without_spans(min_bytes), schema).select("row.*", *schema.names[1:])


def remove_repeated_chunks(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Remove passages whose chunks occur earlier: in a document of smaller id, or before in the same one.

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts come back empty.  Rows without an id stay as they
    are.  Rows with equal id and text count as one document and are cut alike.
    """
    docs = with_parts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")))
    chunks = in_batches(one_row_each(docs).where("doc_id is not null"), _chunks, "digest bigint, doc_id bigint, part bigint, start bigint, length int")
    place = F.struct("doc_id", "part", "start")
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = chunks.join(first, "digest").where(place > F.col("first"))
    return remove_spans(docs.drop("shared"), later.select("doc_id", "part", "start", (F.col("start") + F.col("length")).alias("end")), min_passage)


def without_repeated_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds already."""
    return remove_repeated_chunks(read_documents(spark, base_dir))
