"""Exact and approximate k-nearest-neighbour joins over array<double> features.

Exact search without comparing every pair:

1. A seeded sample of the reference points is halved along its widest features
   until each part stands for about ``cell_size`` points.  The cuts give cells;
   the least and greatest value of each feature in a cell give its box.
2. Every query is compared with its own cell.  Its k-th distance there bounds
   how far away a better neighbour can be.
3. The query then visits only those other cells whose box begins within that
   bound, and the k best of all its visits are kept.

A cell's queries and visitors are dealt over groups of about ``chunk`` rows, each
with the cell's points, so no task grows with the table.  Of points with equal
features only the k+1 with the smallest ids can be a neighbour of anyone; the
others are looked for, but not searched.  Text ids travel as numbers in the same
order and are put back at the end.

Distances are computed exactly with numpy on Arrow batches.  The sample and the
boxes that reach the driver grow with the number of cells, not with the points.
The approximate variant lets a query visit only the cells that begin nearest to
it: a ``probe_share`` of all cells, and at least ``probes``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwise.functions.hashing import hash_uniform
from tabwise.functions.memory import reuse_memory
from tabwise.session import ship_package

SAMPLE_PER_CELL = 64
LEAF = 256
TILE = 16384
"""So many distances are summed up at once, which a processor's cache can hold."""


def _roughly(a: np.ndarray, b: np.ndarray, metric: str) -> tuple[np.ndarray, float]:
    """Distances, squared if Euclidean, between rows of ``a`` and ``b`` summed up the quick way, and how far off they may be."""
    if metric == "euclidean":
        aa, bb = (a * a).sum(1), (b * b).sum(1)
        return aa[:, None] + bb[None, :] - 2.0 * (a @ b.T), 1e-9 * (float(aa.max()) + float(bb.max()) + 1.0)
    out = np.zeros((len(a), len(b)))
    step, b = max(1, TILE // max(1, len(a))), np.ascontiguousarray(b.T)
    for first in range(0, b.shape[1], step):
        part = b[:, first:first + step]
        total, gap = np.zeros((len(a), part.shape[1])), np.empty((len(a), part.shape[1]))
        for f in range(a.shape[1]):
            np.subtract(a[:, f, None], part[f], out=gap)
            total += np.abs(gap, out=gap)
        out[:, first:first + step] = total
    return out, 1e-9 * (float(out.max()) + 1.0)


# Distances equal to this many decimals count as ties (broken by id): equal
# distances summed in another order can differ in the last bits.
TIE_DECIMALS = 9


def _top_k_rows(q_ids, r_ids, qx: np.ndarray, rx: np.ndarray, k: int, exclude_self: bool, metric: str, limit: np.ndarray):
    """Place of the query, reference id and distance of each query row's k smallest (distance, reference id) pairs, exactly.

    References beyond a query's ``limit`` may be left out.

    Candidates are screened by rough distances (Euclidean ones from one matrix
    product, |a|² + |b|² − 2a·b); everything within a safe tolerance of the
    limit or, without one, of each row's k-th screened value is then measured
    exactly and ordered by (distance, id).
    """
    n_q, n_r = qx.shape[0], rx.shape[0]
    approx, tol = _roughly(qx, rx, metric)
    if exclude_self:
        approx[q_ids[:, None] == r_ids[None, :]] = np.inf
    kk = min(k, n_r)
    if np.isfinite(limit).all():
        ceiling = limit * (1 + 1e-9) + 1e-8
        ceiling = ceiling * ceiling if metric == "euclidean" else ceiling
    else:
        ceiling = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
    rows, cols = np.divmod(np.flatnonzero(approx <= (ceiling + tol)[:, None]), n_r)
    real = np.isfinite(approx[rows, cols])
    rows, cols = rows[real], cols[real]
    diff = qx[rows] - rx[cols]
    exact = np.sqrt((diff * diff).sum(1)) if metric == "euclidean" else np.abs(diff).sum(1)
    order = np.lexsort((r_ids[cols], np.round(exact, TIE_DECIMALS), rows))
    rows, cols, exact = rows[order], cols[order], exact[order]
    first = np.searchsorted(rows, np.arange(n_q))
    keep = (np.arange(len(rows)) - first[rows]) < kk
    return rows[keep], r_ids[cols[keep]], exact[keep]


def _halved(x: np.ndarray, size: float):
    """Cuts (feature, greatest value of the lower side, lower part, upper part) down to parts of at most ``size`` rows, which are None."""
    if len(x) <= size:
        return None
    f = int(x.std(0).argmax())
    values = np.sort(x[:, f])
    if values[0] == values[-1]:
        return None
    cut = values[(len(values) - 1) // 2]
    if cut == values[-1]:
        cut = values[np.searchsorted(values, cut) - 1]
    low = x[:, f] <= cut
    return f, cut, _halved(x[low], size), _halved(x[~low], size)


def _parts(cuts, x: np.ndarray) -> list[np.ndarray]:
    """Places of the rows of ``x`` in each part of ``cuts``, in order; some may be empty."""
    done, todo = [], [(cuts, np.arange(len(x)))]
    while todo:
        cut, rows = todo.pop()
        if cut is None:
            done.append(rows)
        else:
            low = x[rows, cut[0]] <= cut[1]
            todo += [(cut[3], rows[~low]), (cut[2], rows[low])]
    return done


def _gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str) -> np.ndarray:
    """Least distance between each row of ``x`` and any point of each box."""
    out = np.zeros((len(x), len(low)))
    for f in range(x.shape[1]):
        gap = np.maximum(np.maximum(low[:, f] - x[:, f, None], x[:, f, None] - high[:, f]), 0)
        out += gap * gap if metric == "euclidean" else gap
    return np.sqrt(out) if metric == "euclidean" else out


def _within(gaps: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Where a box begins within the bound; a little more, so that no tie is lost to rounding."""
    return gaps <= (bound * (1 + 1e-9) + 1e-8)[:, None]


def _search(q_ids: np.ndarray, r_ids: np.ndarray, qx: np.ndarray, rx: np.ndarray, bound: np.ndarray, k: int, exclude_self: bool, metric: str):
    """As ``_top_k_rows``, leaving out references that lie beyond a query's ``bound`` or its k-th distance in the leaves next to it."""
    reuse_memory()
    leaves = [rows for rows in _parts(_halved(rx, LEAF), rx) if len(rows)]
    low, high = (np.stack([side(rx[rows], 0) for rows in leaves]) for side in (np.min, np.max))
    found = []
    for block in _parts(_halved(qx, LEAF), qx):
        for block in np.array_split(block, -(-len(block) // LEAF) or 1):
            if not len(block):
                continue
            x, gaps, limit = qx[block], _gaps(qx[block], low, high, metric), bound[block]
            near = np.concatenate([leaves[j] for j in np.argsort(gaps.mean(0), kind="stable")[:2]])
            d, tol = _roughly(x, rx[near], metric)
            if exclude_self:
                d[q_ids[block][:, None] == r_ids[near]] = np.inf
            if len(near) >= k:
                kth = np.maximum(np.partition(d, k - 1, axis=1)[:, k - 1], 0) + tol
                limit = np.minimum(limit, np.sqrt(kth) if metric == "euclidean" else kth)
            open_leaves = np.flatnonzero(_within(gaps, limit).any(0))
            if len(open_leaves):
                near = np.concatenate([leaves[j] for j in open_leaves])
                rows, ids, distance = _top_k_rows(q_ids[block], r_ids[near], x, rx[near], k, exclude_self, metric, limit)
                found.append((block[rows], ids, distance))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """``values`` as one list for each of ``n`` rows; ``rows`` says to which row each belongs."""
    ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[np.argsort(rows, kind="stable")]))


def _numbered(points: DataFrame, others: DataFrame) -> DataFrame:
    """Each distinct id of both tables with a number; numbers are in the order of the ids."""
    ids = points.select("_id").union(others.select("_id")).distinct().orderBy("_id")
    return ids.select("_id", F.monotonically_increasing_id().alias("_n")).checkpoint()


def _dealt(queries: DataFrame, points: DataFrame, counts: dict[int, int], chunk: int) -> DataFrame:
    """Queries and points by cell, a cell's queries over groups of about ``chunk`` rows, each with all points of the cell."""
    spark = queries.sparkSession
    groups = {c: max(1, math.ceil(n / chunk)) for c, n in counts.items()}
    plan = F.broadcast(spark.createDataFrame(list(groups.items()), "_cell int, _groups int"))
    mine = queries.join(plan, "_cell").select("_cell", F.pmod(F.xxhash64("_n"), "_groups").cast("int").alias("_group"), F.lit(True).alias("_asks"), "_n", "_v", "_bound")
    theirs = points.join(plan, "_cell").select("_cell", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group"), F.lit(False).alias("_asks"), "_n", "_v",
                                               F.lit(0.0).alias("_bound"))
    return mine.unionByName(theirs).repartition(min(2000, max(1, sum(groups.values()))), "_cell", "_group")


def knn_join(queries: DataFrame, reference: DataFrame, k: int, id_col: str = "id", vec_col: str = "features",
             metric: str = "euclidean", exclude_self: bool = True, exact: bool = True, probes: int = 4,
             probe_share: float = 0.5,
             cell_size: int = 8192, chunk: int = 8192, seed: int = 17) -> DataFrame:
    """For every query row, its k nearest reference rows: (id, neighbour, distance, rank).

    Ties are broken by neighbour id.  With ``exclude_self`` a reference row
    with the query's id is never its neighbour.  Rows with a null or NaN
    feature are left out.
    """
    spark = queries.sparkSession
    ship_package(spark)
    id_type = queries.schema[id_col].dataType
    same = reference is queries

    def points(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).alias("_id"), F.col(vec_col).cast("array<double>").alias("_v"))
                .filter(~F.exists("_v", lambda x: x.isNull() | F.isnan(x))))

    q = points(queries)
    r = q if same else points(reference)
    names = None if isinstance(id_type, T.IntegralType) else _numbered(q, r)

    def with_number(df: DataFrame) -> DataFrame:
        return df.select(F.col("_id").cast("bigint").alias("_n"), "_v") if names is None else df.join(names, "_id").select("_n", "_v")

    # The points are read several times (count, cells, boxes, search): materialise them once
    # in the shared checkpoint folder instead of recomputing their upstream plans.
    q = with_number(q).checkpoint()
    copies = F.dense_rank().over(Window.partitionBy("_v").orderBy("_n"))
    r = (q if same else with_number(r)).withColumn("_copy", copies).filter(F.col("_copy") <= k + 1).select("_n", "_v").checkpoint()

    n_ref = r.count()
    if n_ref == 0:
        return spark.createDataFrame([], T.StructType([T.StructField(id_col, id_type), T.StructField("neighbour", id_type),
                                                       T.StructField("distance", T.DoubleType())])).withColumn("rank", F.lit(0))
    share = min(1.0, max(SAMPLE_PER_CELL / cell_size, 4096 / n_ref))
    sample = [row["_v"] for row in r.filter(hash_uniform(seed, "cells", "_n") < share).select("_v").collect()]
    cuts = _halved(np.array(sample, float), max(1.0, cell_size * share)) if sample else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.empty(batch.num_rows, np.int32)
                for number, rows in enumerate(_parts(cuts, _matrix(batch.column("_v")))):
                    cell[rows] = number
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["_n", "_v", "_cell"])

    schema = "_n bigint, _v array<double>, _cell int"
    qa, ra = q.mapInArrow(assign, schema), r.mapInArrow(assign, schema)
    width = len(r.first()["_v"])
    boxes = ra.groupBy("_cell").agg(F.array(*(F.min(F.col("_v")[f]) for f in range(width))).alias("low"),
                                    F.array(*(F.max(F.col("_v")[f]) for f in range(width))).alias("high")).orderBy("_cell").collect()
    cells, low, high = np.array([b["_cell"] for b in boxes]), np.array([b["low"] for b in boxes], float), np.array([b["high"] for b in boxes], float)
    n_probe = len(cells) if exact else max(1, math.ceil(probe_share * len(cells)), probes)

    def split(table: pa.Table):
        asks = table["_asks"].to_numpy()
        mine, theirs = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        return mine, mine["_n"].to_numpy(), theirs["_n"].to_numpy(), _matrix(mine["_v"]), _matrix(theirs["_v"]), mine["_bound"].to_numpy()

    def at_home(table: pa.Table) -> pa.Table:
        """The nearest points in each query's own cell, and the other cells that it has to visit."""
        mine, q_ids, r_ids, qx, rx, bound = split(table)
        n, own, limit = len(mine), table["_cell"][0].as_py(), bound.copy()
        rows, ids, distance = _search(q_ids, r_ids, qx, rx, bound, k, exclude_self, metric) if n and len(r_ids) else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        full = np.bincount(rows, minlength=n) >= k
        farthest = np.zeros(n)
        np.maximum.at(farthest, rows, distance)
        limit[full] = farthest[full]
        visitor, visited = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for first in range(0, n, 1024):
            gaps = _gaps(qx[first:first + 1024], low, high, metric)
            open_cells = _within(gaps, limit[first:first + 1024]) & (cells != own)
            if n_probe < len(cells):
                nearest = np.where(cells == own, -1.0, gaps).argsort(1, kind="stable").argsort(1)
                open_cells &= nearest < n_probe
            at, cell = np.nonzero(open_cells)
            visitor.append(at + first)
            visited.append(cells[cell].astype(np.int32))
        return pa.table({"_n": mine["_n"], "_v": mine["_v"], "_bound": pa.array(limit), "ids": _lists(rows, ids, n), "distances": _lists(rows, distance, n),
                         "cells": _lists(np.concatenate(visitor), np.concatenate(visited), n)})

    def on_visit(table: pa.Table) -> pa.Table:
        _, q_ids, r_ids, qx, rx, bound = split(table)
        rows, ids, distance = _search(q_ids, r_ids, qx, rx, bound, k, exclude_self, metric) if len(q_ids) and len(r_ids) else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"_n": q_ids[rows], "neighbour": ids, "distance": distance})

    def rows_per_cell(df: DataFrame) -> dict[int, int]:
        return {row["_cell"]: row["count"] for row in df.groupBy("_cell").count().collect()}

    home = (_dealt(qa.withColumn("_bound", F.lit(math.inf)), ra, rows_per_cell(qa), chunk).groupBy("_cell", "_group")
            .applyInArrow(at_home, "_n bigint, _v array<double>, _bound double, ids array<bigint>, distances array<double>, cells array<int>").checkpoint())
    found = home.select("_n", F.inline(F.arrays_zip(F.col("ids").alias("neighbour"), F.col("distances").alias("distance"))))
    visits = home.select("_n", "_v", "_bound", F.explode("cells").alias("_cell"))
    if visitors := rows_per_cell(visits):
        found = found.unionByName(_dealt(visits, ra, visitors, chunk).groupBy("_cell", "_group").applyInArrow(on_visit, "_n bigint, neighbour bigint, distance double"))
    rank = F.row_number().over(Window.partitionBy("_n").orderBy(F.round("distance", TIE_DECIMALS), "neighbour"))
    # The neighbour table (k rows per query) is materialised once, so consumers that join or aggregate it
    # do not re-run the distance stage.  It is kept with numbers, which take less room than text ids.
    best = found.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("_n", "neighbour", "distance", "rank").checkpoint()
    if names is None:
        return best.select(F.col("_n").cast(id_type).alias(id_col), F.col("neighbour").cast(id_type).alias("neighbour"), "distance", "rank")
    return (best.join(names.select(F.col("_n").alias("neighbour"), F.col("_id").alias("_name")), "neighbour").join(names, "_n")
            .select(F.col("_id").alias(id_col), F.col("_name").alias("neighbour"), "distance", "rank"))
