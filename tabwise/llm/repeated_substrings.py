"""Removal of every 100-byte string that occurs earlier, by common-prefix intervals of a suffix array.

A suffix array over all bytes would be far larger than the texts, so it is built over
anchors only: positions whose 50-byte hash is the smallest of 51 neighbouring ones.
Every 100-byte string holds an anchor, and equal strings hold it at the same place.

Anchors with the same 50 bytes and the same surroundings as an earlier one are covered
whole.  The rest, about one for each end of a repeat, are sorted by the text that
follows them.  In this suffix array, neighbours that share l bytes form an interval;
its members that also share the 100 - l bytes to their left repeat one string, and all
of them but the first are covered.  Members that differ on the left belong to separate
repeats.  The result holds every occurrence of a repeat, whichever copy comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.chunks import remove_spans
from tabwise.llm.tables import in_batches, one_row_each, read_documents, saved, with_parts
from tabwise.llm.words import mix, span_hashes, text_blocks

REPEAT_BYTES = 100
ANCHOR_BYTES = 50
LEFT_BYTES = REPEAT_BYTES - ANCHOR_BYTES
ROWS_PER_ARRAY = 20_000
PART_BITS = 32
"""Texts that share an id are read as parts of one document; positions hold the part above so many bits."""


def _sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = extreme(values[:-step], values[step:])
        done += step
    return values


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of all texts and the hashes of the 50 bytes from there on."""
    if len(data) < ANCHOR_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(data, at, at + ANCHOR_BYTES, fold_case=False)
    width, most = LEFT_BYTES + 1, np.uint32(2**32 - 1)
    rank = np.full(len(at) + 2 * width - 2, most)
    inner = rank[width - 1:width - 1 + len(at)]
    inner[:] = hashes >> np.uint64(32)
    across = (offsets[1:-1, None] - np.arange(1, ANCHOR_BYTES)).ravel()
    inner[across[(across >= 0) & (across < len(at))]] = most
    chosen = np.flatnonzero((inner == _sliding(np.maximum, _sliding(np.minimum, rank, width), width)) & (inner != most))
    return chosen, hashes[chosen]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, parts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "part"))
        for block in text_blocks(batch.column("text"), 1 << 20):
            at, hashes = find_anchors(block.data, block.offsets)
            doc = np.searchsorted(block.offsets, at, "right") - 1
            first = np.maximum(at - LEFT_BYTES, block.offsets[doc])
            last = np.minimum(at + REPEAT_BYTES, block.offsets[doc + 1])
            around = span_hashes(block.data, first, last, fold_case=False) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            wide = last - first >= REPEAT_BYTES
            anchor, around = hashes[wide].view(np.int64).copy(), (around[wide] >> np.uint64(24)).astype(np.int64)
            owner, at = ids[block.first + doc[wide]].astype(np.int64), (at - block.offsets[doc])[wide] + (parts[block.first + doc[wide]] << PART_BITS)
            # Copies of an earlier anchor of this block are settled: they travel under keys of their own, so a
            # passage that many documents share doesn't fill one task.
            order = np.lexsort((at, owner, around, anchor))
            copy = order[1:][(anchor[order][1:] == anchor[order][:-1]) & (around[order][1:] == around[order][:-1])]
            covered = np.zeros(len(anchor), bool)
            covered[copy] = True
            anchor[copy] = mix(owner[copy].view(np.uint64) * np.uint64(1 << 32) + at[copy].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, around, owner, at, covered)], ["anchor", "around", "doc_id", "at", "covered"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From anchors sorted by hash, surroundings and place: those with an equal earlier one, and the first
    of each surroundings where an anchor has several.  Only one row is carried between batches."""
    last, waiting = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in ("anchor", "around", "doc_id", "at")]
        anchor, around = columns[:2]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])
        new[0] = last != (anchor[0], around[0])
        firsts = np.flatnonzero(new)
        several = np.zeros(len(anchor), bool)
        several[firsts[1:]] = anchor[firsts[1:]] == anchor[firsts[:-1]]
        if len(firsts):
            several[firsts[0]] = last is not None and last[0] == anchor[firsts[0]]
        out = []
        if waiting is not None and len(firsts):
            if several[firsts[0]]:
                out.append((waiting, [False]))
            waiting = None
        several[firsts[:-1]] |= several[firsts[1:]]
        if len(firsts) and not several[firsts[-1]]:
            waiting = [c[firsts[-1]:firsts[-1] + 1] for c in columns]
        covered = ~new | batch.column("covered").to_numpy(zero_copy_only=False)
        keep = covered | several
        out.append(([c[keep] for c in columns], covered[keep]))
        last = (anchor[-1], around[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([c[k] for c, _ in out])) for k in (0, 2, 3)] + [pa.array(np.concatenate([x for _, x in out]).astype(bool))],
            ["anchor", "doc_id", "at", "covered"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each listed anchor: 50 bytes before it and 100 from it on, fewer at a text's ends."""
    for batch in batches:
        rows = []
        for doc, text, anchors in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("anchors")):
            if anchors.is_valid:
                data = text.as_py().encode()
                for a in anchors.as_py():
                    at = a["at"] & (1 << PART_BITS) - 1
                    rows.append((a["anchor"], doc, a["at"], data[max(0, at - LEFT_BYTES):at], data[at:at + REPEAT_BYTES]))
        for first in range(0, len(rows), 10_000):
            columns = zip(*rows[first:first + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                             ["anchor", "doc_id", "at", "before", "after"])


def suffix_array(texts: list[bytes], groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the texts by group and content, and the bytes that each shares with the one before it (-1: another group)."""
    padded = -(-width // 8) * 8
    table = np.frombuffer(b"".join(t.ljust(padded, b"\0") for t in texts), np.uint8).reshape(-1, padded)
    order = np.lexsort([*table.view(">u8").astype(np.uint64).T[::-1], groups])
    table, sizes = table[order], np.array([len(t) for t in texts])[order]
    differ = np.concatenate((table[1:] != table[:-1], np.ones((len(table) - 1, 1), bool)), 1).argmax(1)
    shared = np.minimum(differ, np.minimum(sizes[1:], sizes[:-1]))
    return order, np.concatenate(([-1], np.where(groups[order][1:] == groups[order][:-1], shared, -1)))


def repeated_spans(anchors: np.ndarray, places: np.ndarray, before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows and distances to the left at which a 100-byte string starts that an earlier row holds too.

    ``places`` orders the rows by document and position.
    """
    right_order, right_shared = suffix_array(after, anchors, REPEAT_BYTES)
    left_order, left_shared = suffix_array([b[::-1] for b in before], anchors, LEFT_BYTES)
    sizes = np.array([len(b) for b in before])
    rows, lefts = [], []
    for left in range(LEFT_BYTES + 1):
        # Members of one interval at this depth, and of one class to the left, hold the same string.
        interval, side = np.empty(len(anchors), np.int64), np.empty(len(anchors), np.int64)
        interval[right_order] = np.cumsum(right_shared < REPEAT_BYTES - left)
        side[left_order] = np.cumsum(left_shared < left)
        string = interval * (len(anchors) + 1) + side
        order = np.lexsort((places, string))
        later = order[1:][string[order][1:] == string[order][:-1]]
        later = later[sizes[later] >= left]
        rows.append(later)
        lefts.append(np.full(len(later), left))
    return np.concatenate(rows), np.concatenate(lefts)


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans(table: pa.Table) -> pa.RecordBatch:
        docs, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        places = np.empty(len(at), np.int64)
        places[np.lexsort((at, docs))] = np.arange(len(at))
        row, left = repeated_spans(table["anchor"].to_numpy(), places, table["before"].to_pylist(), table["after"].to_pylist())
        # A row's strings start at neighbouring bytes for the most part; one span holds each such run.
        order = np.lexsort((-left, row))
        row, left = row[order], left[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (left[1:] != left[:-1] - 1)
        last = np.flatnonzero(np.append(new[1:], True)) if len(row) else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(docs[row[new]]), pa.array(at[row[new]] - left[new]), pa.array(at[row[last]] - left[last] + REPEAT_BYTES)],
                                          ["doc_id", "start", "end"])

    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) >= ROWS_PER_ARRAY:
            table = pa.concat_tables(held)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if whole:
                yield spans(table.slice(0, whole))
            held = [table.slice(whole)]
    if held:
        yield spans(pa.concat_tables(held))


def _cut(docs: DataFrame) -> DataFrame:
    """Cut repeats from the texts of what ``with_parts`` returns, and keep the other columns."""
    texts = one_row_each(docs.select("doc_id", "text", "part", "shared")).where("doc_id is not null").drop("shared")
    anchors = in_batches(texts, _anchors, "anchor bigint, around bigint, doc_id bigint, at bigint, covered boolean")
    sorted_anchors = anchors.repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "at")
    found = saved(in_batches(sorted_anchors, _repeated, "anchor bigint, doc_id bigint, at bigint, covered boolean"))

    part = lambda at: F.shiftright(at, PART_BITS).alias("part")
    inside = lambda at: F.col(at).bitwiseAND(F.lit((1 << PART_BITS) - 1))
    ends = found.where("not covered").groupBy("doc_id", part("at")).agg(F.collect_list(F.struct("anchor", "at")).alias("anchors"))
    around = in_batches(texts.join(ends, ["doc_id", "part"], "left"), _surroundings, "anchor bigint, doc_id bigint, at bigint, before binary, after binary")
    partial = in_batches(around.repartition("anchor").sortWithinPartitions("anchor"), _covered, "doc_id bigint, start bigint, end bigint")
    whole = found.where("covered").select("doc_id", part("at"), (inside("at") - LEFT_BYTES).alias("start"), (inside("at") + REPEAT_BYTES).alias("end"))
    return remove_spans(docs.drop("shared"), whole.unionByName(partial.select("doc_id", part("start"), inside("start").alias("start"), inside("end").alias("end"))))


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier, in a document of smaller id or the same one.

    ``docs`` needs ``doc_id`` and ``text``.  Strings overlap freely and are judged on the input.  Null and empty texts
    come back empty; rows without an id stay as they are.  Rows with equal id and text count as one document and are cut
    alike.  Returns the columns of ``remove_spans``.
    """
    return _cut(with_parts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))))


def without_repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the 100-byte strings that occur earlier."""
    return remove_repeated_substrings(read_documents(spark, base_dir))


def keep_first_occurrences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with repeated strings cut from their texts; documents of which nothing is left go.

    Of rows with equal id and text one stays.  Rows without an id stay as they are.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))
    kept = _cut(one_row_each(with_parts(rows))).where("n_removed = 0 or text <> ''")
    return kept.select(*[F.col("text") if c == "text" else F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col("rest")[c].alias(c) for c in docs.columns])
