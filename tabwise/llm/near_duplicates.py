"""Near-duplicate documents by HyperMinHash sketches, banding and a check on full shingle sets.

Each distinct set of five-word shingles gets a sketch of 192 registers.  A
register covers one slice of the hash range and keeps its smallest hash in 16
bits: the leading-zero count and ten mantissa bits.  Sets that agree on all six
registers of one of 32 bands are candidates.  In a band's bucket every member is
paired with the bucket's first document only, so a bucket of n copies costs n
pairs.  The sketches, corrected for chance collisions, rule out pairs that are
clearly too far apart; the others are confirmed on their full sets.  Members of
one bucket that still lie in different components are then paired with each
other, so no link inside a bucket is lost.  At a similarity of 0.85 a pair shares
no bucket with a probability of about 3e-7, at 0.8 of about 6e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.components import connected_components
from tabwise.llm.tables import in_batches, read_documents, runs, saved, with_listed
from tabwise.llm.words import find_words, mix, shingle_hashes, span_hashes, text_blocks

REGISTERS = 192
BAND_REGISTERS = 6
MANTISSA_BITS = 10
EMPTY = 0xFFFF
PAIRS_PER_GROUP = 256
TILE_ROWS = 1024
SLACK = 4  # standard errors of the estimate

_EDGES = (np.arange(REGISTERS, dtype=object) * 2**64 // REGISTERS).astype(np.uint64)
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch binary"


def registers(minima: np.ndarray) -> np.ndarray:
    """Compress the smallest hash of each slice; 64-bit zero minus one marks an empty slice."""
    # A double holds the position of the leading one in its exponent and what follows in its mantissa.
    bits = np.maximum(minima, np.uint64(1)).astype(np.float64).view(np.uint64)
    packed = (bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    return np.where(minima == np.uint64(2**64 - 1), EMPTY, packed).astype(np.uint16)


def set_minima(values: np.ndarray) -> np.ndarray:
    """Distance from each slice's lower edge to the smallest of the sorted ``values`` inside it."""
    at = np.searchsorted(values, _EDGES)
    until = np.append(at[1:], len(values))
    padded = np.append(values, np.uint64(0))
    return np.where(at < until, padded[at] - _EDGES, np.uint64(2**64 - 1))


def text_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(data, offsets)
    shingles, bounds = shingle_hashes(span_hashes(data, words.starts, words.ends), words.bounds)
    for k in range(len(offsets) - 1):
        yield np.unique(shingles[bounds[k]:bounds[k + 1]])


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            sizes, digests, minima = [], [], []
            for values in text_sets(block.data, block.offsets):
                sizes.append(len(values))
                digests.append(np.array([values.sum(), mix(values ^ np.uint64(len(values))).sum()], np.uint64).tobytes())
                minima.append(set_minima(values))
            sketches = registers(np.array(minima))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.last - block.first), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array([s.tobytes() for s in sketches], pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"])


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates of sketch pairs, and the number of registers that each rests on.

    Two unrelated minima share a register with a probability of about
    2^-10 * ab / ((a + b)^2 * 2 ln 2); the share of equal registers is corrected for it.
    """
    used = ((a != EMPTY) | (b != EMPTY)).sum(1)
    equal = ((a == b) & (a != EMPTY)).sum(1) / np.maximum(used, 1)
    chance = 2.0**-MANTISSA_BITS * size_a * size_b / np.maximum(size_a + size_b, 1.0)**2 / (2 * np.log(2))
    return (equal - chance) / (1 - chance), used


def may_reach(similarity: float, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether sketch pairs can have the similarity, given the estimate's error."""
    guess, used = estimated_similarity(a, b, size_a, size_b)
    return guess >= similarity - SLACK * np.sqrt(similarity * (1 - similarity) / np.maximum(used, 1))


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _plausible(similarity: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b")]
            near = may_reach(similarity, _sketch_matrix(batch.column("sketch_a")), _sketch_matrix(batch.column("sketch_b")), *sizes)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return keep


def _different(components: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, k: int, similarity: float) -> np.ndarray:
    """Rows before ``k`` that lie in another component than row ``k`` and may be linked with it."""
    ratio = sizes[:k] / sizes[k]
    at = np.flatnonzero((components[:k] != components[k]) & (ratio >= similarity) & (ratio * similarity <= 1))
    return at[may_reach(similarity, sketches[at], sketches[k:k + 1], sizes[at], sizes[k])] if len(at) else at


def _with_partners(similarity: float):
    """The rows of each tile that may be linked across components and share no earlier band."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            components, sizes = tile["component"].to_numpy(), tile["n_shingles"].to_numpy()
            sketches, band = _sketch_matrix(tile["sketch"]), tile["band"][0].as_py()
            bands = sketches.reshape(len(tile), -1, BAND_REGISTERS)
            wanted = np.zeros(len(tile), bool)
            for k in range(1, len(tile)):
                at = _different(components, sizes, sketches, k, similarity)
                if len(at):
                    equal = (bands[at] == bands[k]).all(2) & (bands[k] != EMPTY).any(1)
                    at = at[equal.argmax(1) == band]
                    wanted[at] = True
                    wanted[k] |= len(at) > 0
            if wanted.any():
                yield from tile.select(["tile", "doc_id", "component"]).filter(pa.array(wanted)).combine_chunks().to_batches()
    return find


def _links_across(percent: int):
    """Links between the components of each tile, confirmed on full shingle sets; one link joins two components."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            ids, components = tile["doc_id"].to_numpy(), tile["component"].to_numpy().copy()
            sets = [x for block in text_blocks(tile["text"].combine_chunks()) for x in text_sets(block.data, block.offsets)]
            sizes, sketches = np.array([len(x) for x in sets]), registers(np.array([set_minima(x) for x in sets]))
            links = []
            for k in range(1, len(sets)):
                for j in _different(components, sizes, sketches, k, percent / 100):
                    both = len(np.intersect1d(sets[j], sets[k], assume_unique=True)) if components[j] != components[k] else 0
                    if 100 * both >= percent * (sizes[j] + sizes[k] - both):
                        links.append((ids[k], ids[j]))
                        components[components == components[k]] = components[j]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(links).T], ["a", "b"])
    return confirm


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        """The group's documents that are linked with its lead."""
        table = table.combine_chunks()
        ids, lead = table["doc_id"].to_numpy(), table["lead"][0].as_py()
        sets: list[np.ndarray] = []
        for batch in table.to_batches():
            for block in text_blocks(batch.column("text")):
                sets += text_sets(block.data, block.offsets)
        first = sets[int(np.flatnonzero(ids == lead)[0])]
        linked = []
        for doc, values in zip(ids, sets):
            both = len(np.intersect1d(first, values, assume_unique=True))
            if doc != lead and 100 * both >= percent * (len(first) + len(values) - both):
                linked.append(int(doc))
        return pa.table({"a": pa.array(linked, pa.int64()), "b": pa.array([lead] * len(linked), pa.int64())})
    return confirm


def confirmed_links(docs: DataFrame, sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets reach the similarity.

    Documents travel to the pairs' second member, at most a few hundred at a
    time: a document with many partners is sent to several groups.
    """
    size = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"))
    sketch = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    # Sets whose sizes differ too much cannot be linked, so their sketches need not meet.
    alike = saved(pairs.join(size("a"), "a").join(size("b"), "b")
                  .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
    lead_sketches = saved(sketch("b").join(alike, "b", "left_semi"))
    likely = saved(alike.join(sketch("a"), "a").join(lead_sketches, "b").mapInArrow(_plausible(percent / 100), "a bigint, b bigint"))
    groups = likely.groupBy("b").agg(F.ceil(F.count("*") / PAIRS_PER_GROUP).alias("groups"))
    members = likely.join(groups, "b").select(F.col("a").alias("doc_id"), F.col("b").alias("lead"), F.expr("pmod(xxhash64(a), groups)").alias("part"))
    leads = groups.select(F.col("b").alias("doc_id"), F.col("b").alias("lead"), F.explode(F.expr("sequence(0L, groups - 1)")).alias("part"))
    # Written first, so that it is not computed twice.  Only texts of a pair are shuffled.
    wanted = saved(members.unionByName(leads))
    texts = with_listed(docs, wanted).where("listed").join(wanted, "doc_id").select("doc_id", "text", "lead", "part")
    return texts.groupBy("lead", "part").applyInArrow(_confirm(percent), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs`` with ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept``.  Null, empty and blank texts have
    no shingles and stay alone.  Rows that share an id share its component; a row
    without an id has none and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = saved(in_batches(docs, _sketch_batches, _SKETCH_SCHEMA).withColumn("row", F.monotonically_increasing_id()))
    full = rows.where("n_shingles > 0 and doc_id is not null")
    firsts = saved(full.groupBy("digest").agg(F.min("doc_id").alias("first"), F.min_by("row", "doc_id").alias("row")))
    copies = full.select("doc_id", "digest").join(firsts.select("digest", "first"), "digest").select("doc_id", "first")
    one_each = firsts.groupBy("first").agg(F.min("row").alias("row"))
    sketches = saved(full.join(one_each, "row", "left_semi"))

    n_bands, width = REGISTERS // BAND_REGISTERS, 2 * BAND_REGISTERS
    band = F.expr(f"substring(sketch, {width} * band + 1, {width})")
    buckets = (sketches.select("doc_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))).alias("band"))
               .where(band != F.lit(b"\xff" * width)).select("doc_id", "band", F.xxhash64("band", band).alias("bucket")))
    leads = buckets.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    shared = saved(buckets.join(leads.select("bucket", "lead"), "bucket"))
    pairs = shared.where("doc_id <> lead").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")).distinct()
    links = saved(confirmed_links(docs, sketches, pairs, percent))
    components = connected_components(links)

    # Buckets whose members ended up in several components: compare the members across them.
    placed = saved(shared.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                   .select("bucket", "band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low <> high").select("bucket", F.ceil(F.col("n") / TILE_ROWS).alias("tiles")))
    # Written before it meets the sketches: its size is then known, and sketches are shuffled only if they must be.
    tiles = saved(placed.join(split, "bucket").withColumn("own", F.expr("pmod(xxhash64(doc_id), tiles)"))
                  .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
                  .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "band", "doc_id", "component"))
    tiles = tiles.join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id")
    by_tile = lambda df: df.repartition("tile").sortWithinPartitions("tile")
    wanted = saved(in_batches(by_tile(tiles), _with_partners(percent / 100), "tile bigint, doc_id bigint, component bigint"))
    texts = by_tile(wanted.join(with_listed(docs, wanted).where("listed").drop("listed"), "doc_id"))
    more = saved(in_batches(texts, _links_across(percent), "a bigint, b bigint"))
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    component = (copies.join(components.withColumnRenamed("id", "first"), "first", "left")
                 .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id")))
    return (rows.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicate_groups(read_documents(spark, base_dir))


def first_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group linked by a similarity of 0.8 or more."""
    groups = near_duplicate_groups(docs, percent=80)
    dropped = saved(groups.where("not kept").select("doc_id").distinct())
    seen = with_listed(docs, dropped)
    return seen.where("not listed").unionByName(seen.where("listed").join(dropped, "doc_id", "left_anti")).drop("listed")
