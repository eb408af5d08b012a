"""Exact top-k inner products over vectors of whole numbers by MaxScore.

Each dimension is a query term, and its postings are the components of all vectors.
Within a shard, a term's bound is the most that it can add to a query's score.
Terms with large bounds are essential: their postings are traversed for every
vector.  The others are probed in turn, and only for vectors that can still reach
the k-th best score found so far.  The shards' best rows are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.tables import in_batches, saved
from tabwise.sources.tables import table_path

QUERIES_PER_PASS = 4096
SCALE = 256


def best_of_shard(vectors: np.ndarray, ids: np.ndarray, extremes: np.ndarray, query: np.ndarray, query_id: int, k: int,
                  floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` that score among the query's ``k`` best and at least ``floor``, with their scores.

    ``extremes`` holds the smallest and the largest component in each dimension.
    """
    low, high = np.sort(extremes * query, 0)
    terms = np.argsort(low - high, kind="stable")
    essential = np.searchsorted(np.cumsum((high - low)[terms]), 0.75 * (high - low).sum()) + 1
    rows, done = np.flatnonzero(ids != query_id), essential
    scores = vectors[:, terms[:essential]] @ query[terms[:essential]]
    scores = scores[rows]
    while len(rows):
        rest = terms[done:]
        if len(scores) > k:  # what the k best have for certain
            floor = max(floor, np.partition(scores, -k)[-k] + low[rest].sum())
        able = scores + high[rest].sum() >= floor
        rows, scores = rows[able], scores[able]
        if not len(rest):
            break
        probe = rest[:max(1, len(rest) // 2)]
        scores = scores + vectors[np.ix_(rows, probe)] @ query[probe]
        done += len(probe)
    return rows, scores


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors, best = np.full(len(queries), -np.inf), [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("vec_id").to_numpy(), as_matrix(batch.column("vector"), queries.shape[1])
            extremes = np.stack((vectors.min(0), vectors.max(0)))
            for q, query in enumerate(queries):
                rows, scores = best_of_shard(vectors, ids, extremes, query, query_ids[q], k, floors[q])
                scores, found = np.append(best[q][0], scores), np.append(best[q][1], ids[rows])
                order = np.lexsort((found, -scores))[:k]
                best[q] = scores[order], found[order]
                if len(order) == k:
                    floors[q] = best[q][0][-1]
        counts = [len(s) for s, _ in best]
        if sum(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries)), counts)), pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([v for _, v in best])),
                 pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))], ["query", "query_id", "vec_id", "score"])
    return search


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` columns; shorter lists end in zeros, longer ones are cut."""
    lengths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for each query, exactly, with ties to smaller ids.

    ``vectors`` needs ``vec_id`` and ``embedding``; components x count as floor(scale * x).  Vectors that are null or
    hold a null or non-finite component take no part; missing components of shorter ones count as 0.  Queries are
    taken in passes of a few thousand, each against all vectors, so memory does not depend on their number.
    Queries that share an id get a list each; vectors with the query's own id are no candidates.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
              .withColumn("vector", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))))
    queries = usable.where(is_query)
    passes = -(-queries.count() // (QUERIES_PER_PASS // 2))
    found = None
    for number in range(max(1, passes)):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, passes))) == number).select("vec_id", "vector").collect()
        width = max((len(r["vector"]) for r in rows), default=0)
        block = np.array([r["vector"] + [0.0] * (width - len(r["vector"])) for r in rows]).reshape(len(rows), width)
        ids = np.array([r["vec_id"] for r in rows], np.int64)
        part = saved(in_batches(usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector"), _search(ids, block, k), "query bigint, query_id bigint, vec_id bigint, score bigint"))
        part = part.withColumn("pass", F.lit(number))
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("pass", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest_by_inner_product(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 50 == 0)
