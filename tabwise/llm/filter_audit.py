"""What each quality filter removes, alone, after others and on average over all orders.

For every part of a corpus and every filter there is a posting list: the sorted ids of
the documents that fail it.  What a filter removes after others is its list without the
union of theirs.  Lists are cut into ranges of ids, so no task holds more than a range,
and the sizes found in the ranges add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.tables import in_batches, read_documents, saved
from tabwise.sources.tables import table_path

_RUN = 64


def places(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the sorted ``ids`` the place of the first of the sorted ``among`` that is not smaller.

    Every 64th id is looked up, and the ids after it gallop on from there: strides double until they would pass, then halve.
    """
    at, last = np.repeat(np.searchsorted(among, ids[::_RUN]), _RUN)[:len(ids)], len(among) - 1

    def clear(stride: int) -> np.ndarray:
        end = at + stride - 1
        return (end <= last) & (among[np.minimum(end, last)] < ids)

    stride = 1
    while last >= 0 and (ahead := clear(stride)).any():
        at, stride = at + stride * ahead, 2 * stride
    while stride > 1:
        stride //= 2
        at = at + stride * clear(stride)
    return at


def without(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Sorted ``ids`` that are not in the sorted ``among``."""
    if not len(ids) or not len(among):
        return ids
    at = places(ids, among)
    return ids[(at == len(among)) | (among[np.minimum(at, len(among) - 1)] != ids)]


def union(lists: Sequence[np.ndarray]) -> np.ndarray:
    """Sorted ids that are in any of the sorted lists; shorter lists are merged into the longest."""
    merged, *rest = sorted(lists, key=len, reverse=True) or [np.zeros(0, np.int64)]
    for ids in rest:
        new = without(ids, merged)
        merged = np.insert(merged, places(new, merged), new)
    return merged


def posting_lists(docs: DataFrame, part: Column, conditions: Mapping[str, Column]) -> DataFrame:
    """Sorted ids of the documents for which each condition holds, for every part and range of ids.

    ``docs`` needs ``doc_id``, a whole number.  Returns ``part``, ``n_docs`` (documents of the part in this range) and a list of ids
    for each of ``conditions``.  A null condition counts as false, a null part as the empty string.  Rows of a part that share an id
    are one document, which meets a condition if any of them does; rows without an id are taken for one such document.
    """
    names = list(conditions)
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("doc_id"),
                       *(F.coalesce(c, F.lit(False)).alias(name) for name, c in conditions.items()))
    rows = saved(rows.groupBy("doc_id", "part").agg(*(F.max(name).alias(name) for name in names)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ids = batch.column("part").dictionary_encode(), batch.column("doc_id").to_numpy()
            number = parts.indices.to_numpy()
            meets = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
            inside = [number == k for k in range(len(parts.dictionary))]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary, pa.array([int(x.sum()) for x in inside], pa.int64()),
                 *(pa.array([ids[x & m] for x in inside], pa.list_(pa.int64())) for m in meets)], ["part", "n_docs", *names])

    ordered = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return in_batches(ordered, gather, "part string, n_docs bigint" + "".join(f", `{name}` array<bigint>" for name in names))


def removed_after(lists: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """How many documents each filter removes after every set of other filters, by part.

    ``lists`` comes from ``posting_lists``; ``filters`` and ``marks`` name its lists.  Returns ``part``, ``before`` (a bit for each filter
    applied earlier), ``filter`` (its place in ``filters``), ``n_docs``, ``removed``, and how many of these are in the list of each mark.
    """
    n = len(filters)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                part, n_docs = batch.column("part")[row].as_py(), batch.column("n_docs")[row].as_py()
                fails, marked = ([batch.column(name)[row].values.to_numpy() for name in names] for names in (filters, marks))
                for before in range(1 << n):
                    gone = union([fails[f] for f in range(n) if before >> f & 1])
                    for f in range(n):
                        if not before >> f & 1:
                            removed = without(fails[f], gone)
                            sizes = [n_docs, len(removed), *(len(removed) - len(without(removed, ids)) for ids in marked)]
                            found[part, before, f] = found.get((part, before, f), 0) + np.array(sizes)
        if found:
            columns = [*zip(*found), *np.stack(list(found.values()), 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [pa.string(), pa.int32(), pa.int32()] + [pa.int64()] * len(columns))],
                                             ["part", "before", "filter", "n_docs", "removed", *marks])

    schema = "part string, before int, filter int, n_docs bigint, removed bigint" + "".join(f", `{m}` bigint" for m in marks)
    sizes = in_batches(lists.select("part", "n_docs", *filters, *marks), measure, schema)
    return sizes.groupBy("part", "before", "filter").agg(*(F.sum(c).alias(c) for c in ("n_docs", "removed", *marks)))


def all_orders(sizes: DataFrame, names: str, marks: Sequence[str] = ()) -> DataFrame:
    """Outcome of every step of every order of the filters, from what ``removed_after`` returns.

    ``names`` has one letter for each filter.  Returns ``part``, ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant`` (fail the
    filter but went before), ``unique_fails`` (fail it alone), ``marks``, and ``shapley`` (what the filter removes, summed over all orders).
    """
    n = len(names)
    orders = [("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
              for order in permutations(range(n)) for step in range(n)]
    steps = sizes.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    times = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), F.bit_count("before") + 1)
    of_filter = sizes.groupBy("part", "filter").agg(
        F.max("removed").alias("fails"), F.min("removed").alias("unique_fails"), F.sum(F.col("removed") * times).alias("shapley"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (sizes.join(of_filter, ["part", "filter"]).join(F.broadcast(steps), ["before", "filter"])
            .withColumn("kept", F.col("n_docs") - F.sum("removed").over(so_far))
            .select("part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *marks, "shapley"))


def text_figures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, a digest of the text, and which of four text filters it fails; a null text counts as empty."""
    words = F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    read = docs.select("doc_id", "lang", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select("*", words.alias("words"))
    return read.select("doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size("words") < 200).alias("short"),
                       (2 * F.size(F.array_distinct("words")) < F.size("words")).alias("repetitive"),
                       (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("bigint") > 3 * F.length("text").cast("bigint")).alias("capitals"),
                       F.col("text").rlike("[#$%&*|]").alias("symbols"))


def quality_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction of five filters on the documents of each language, for all orders in which they can be applied.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 3 percent capitals.  D: holds one of ``#$%&*|``.
    E: has the text of a smaller ``doc_id``.  ``good_lost`` and ``toxic_lost`` count removed documents that are labelled so.
    """
    docs = saved(text_figures(read_documents(spark, base_dir)))
    # Written first, so that only texts which occur more than once take part in the join.
    copies = saved(docs.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    labels = (spark.read.parquet(table_path(base_dir, "labels")).where("doc_id is not null and (quality = 1 or toxic = 1)")
              .groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost")))
    filters, marks = ["short", "repetitive", "capitals", "symbols", "copy"], ["good_lost", "toxic_lost"]
    known = docs.join(copies, "digest", "left").join(labels, "doc_id", "left").withColumn("copy", F.col("doc_id") > F.col("first_id"))
    lists = posting_lists(known, F.col("lang"), {name: F.col(name) for name in filters + marks})
    return all_orders(saved(removed_after(lists, filters, marks)), "ABCDE", marks)
