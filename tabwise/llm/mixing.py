"""Mix sources to target weights by budgets that run down a tree, in DataFrame operations only.

The tree's levels are columns, such as domain, language and source.  A node hands its
token budget to its children in proportion to their weights.  A child that cannot use
its part, even when its documents are repeated as often as allowed, takes what it can,
and its siblings share the rest; only what no sibling can use goes to the level above.
Each leaf then takes whole epochs of its documents, and of the last epoch a prefix in
seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.tables import read_documents, saved

LEVELS = ("domain", "lang", "source")
DOCS_PER_SPAN = 1000


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.items():
        out = F.when(F.col(column) == value, float(weight)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """Hand ``budget`` down the tree and return each leaf's ``budget``.

    ``leaves`` has the levels, each leaf's ``room`` in tokens, and optionally ``least``, which it gets in any case.
    Children of a node share what it has in proportion to their weights, within those bounds.  A weight of 0 leaves
    a branch with its ``least``, or nothing.
    """
    some = F.lit(True)
    for c in levels:
        some = some & (_weight(c, weights.get(c, {})) > 0)
    least = F.col("least") if "least" in leaves.columns else F.lit(0.0)
    leaves = leaves.select(F.lit(0).alias("_root"), *levels, least.alias("least"), F.when(some, F.greatest(least, "room")).otherwise(least).alias("most"))
    given = leaves.groupBy("_root").agg(F.greatest(F.sum("least"), F.least(F.sum("most"), F.lit(float(budget)))).alias("given"))
    for depth, level in enumerate(levels, 1):
        parent, path = ["_root", *levels[:depth - 1]], ["_root", *levels[:depth]]
        nodes = leaves.groupBy(*path).agg(F.sum("least").alias("least"), F.sum("most").alias("most")).withColumn("w", _weight(level, weights.get(level, {})))
        # At a common rate, a node gets rate * w.  It starts to take more than its least at one rate and is full at
        # another; between these steps, what all siblings take grows evenly.
        steps = (nodes.where("most > least").select(*parent, level, F.inline(F.array(
            F.struct((F.col("least") / F.col("w")).alias("rate"), F.col("w").alias("change")), F.struct((F.col("most") / F.col("w")).alias("rate"), (-F.col("w")).alias("change"))))))
        order = Window.partitionBy(*parent).orderBy("rate", "change", level)
        steps = steps.withColumn("slope", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("next", F.lead("rate").over(order))
        steps = steps.withColumn("rise", F.greatest(F.col("slope"), F.lit(0.0)) * (F.col("next") - F.col("rate")))
        steps = steps.withColumn("before", F.coalesce(F.sum("rise").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        extra = nodes.groupBy(*parent).agg(F.sum("least").alias("sum")).join(given, parent).select(*parent, (F.col("given") - F.col("sum")).alias("extra"))
        reached = (F.col("before") + F.col("rise") >= F.col("extra")) & (F.col("slope") > 0)
        # Every later step is reached too, but begins above the rate looked for.
        at = F.greatest(F.col("rate"), F.col("rate") + (F.col("extra") - F.col("before")) / F.col("slope"))
        rate = steps.join(extra, parent).groupBy(*parent).agg(F.min(F.when(reached, at)).alias("rate"))
        given = nodes.join(rate, parent, "left").select(*path, F.greatest("least", F.least("most", F.coalesce(F.col("rate") * F.col("w"), F.col("most")))).alias("given"))
    return given.select(*levels, F.col("given").alias("budget"))


def mix_sources(docs: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[str, Mapping[str, float]] | None = None,
                size: float = 1.0, least_epochs: int = 0, most_epochs: int = 4, seed: int = 0) -> DataFrame:
    """How often each document is taken to reach ``size`` times the corpus at the target weights.

    ``docs`` needs ``doc_id``, ``text`` and the ``levels``; a null level is a branch of its own, called "".
    ``weights`` holds weights by level and value, 1 where none is given; 0 leaves a branch out.  Every leaf is taken
    between ``least_epochs`` and ``most_epochs`` times, so targets beyond that are met as nearly as possible.
    Every row counts, also with a null or repeated id; rows with equal ids in one leaf have no fixed order.
    Returns ``doc_id``, the levels, ``n_tokens`` (words, at least 1) and ``copies``.
    """
    words = F.greatest(F.size(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\s+")), F.lit(1)).cast("bigint")
    rows = saved(docs.select("doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels], words.alias("n_tokens")))
    leaves = saved(rows.groupBy(*levels).agg(F.sum("n_tokens").cast("double").alias("supply"), F.count("*").alias("docs")))
    total = leaves.agg(F.sum("supply")).first()[0] or 0.0
    bounds = leaves.withColumn("room", F.col("supply") * most_epochs).withColumn("least", F.col("supply") * least_epochs)
    budgets = saved(leaves.join(leaf_budgets(bounds, levels, weights or {}, total * size), list(levels))
                    .select(*levels, F.floor(F.col("budget") / F.col("supply") + 1e-9).alias("epochs"), "budget", "supply",
                            F.ceil(F.col("docs") / DOCS_PER_SPAN).alias("spans"))
                    .withColumn("prefix", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("supply"))))

    # A leaf's order is cut into spans, so a large leaf is totalled by many tasks.
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed), "epochs"), F.lit(1 << 40)) / (1 << 40)  # each epoch has its own order
    spread = rows.join(budgets, list(levels)).withColumn("u", place).withColumn("span", F.floor(F.col("u") * F.col("spans")))
    sums = spread.groupBy(*levels, "span").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy(*levels).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*levels, "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*levels, "span").orderBy("u", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.col("offset") + F.sum("n_tokens").over(inside)
    return (spread.join(offsets, [*levels, "span"]).withColumn("taken", (reach <= F.col("prefix") + 1e-6).cast("bigint"))
            .select("doc_id", *levels, "n_tokens", (F.col("epochs") + F.col("taken")).alias("copies")))


def with_domain(docs: DataFrame) -> DataFrame:
    """Tell tables from prose by their column marks."""
    return docs.withColumn("domain", F.when(F.col("text").contains(" | "), "table").otherwise("prose"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mixture as large as the corpus: nine parts prose to one part tables, with languages and sources even below that."""
    return mix_sources(with_domain(read_documents(spark, base_dir)), weights={"domain": {"prose": 9, "table": 1}})


def repeat_rare_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep every document and repeat those of rare languages until English has two fifths and the others share the rest evenly.

    That takes half as much again as the corpus has, if English makes up three fifths of it.  No document is taken more
    than four times, so a very rare language may stay below its part.  Within a language, sources are evened out as far as
    keeping every document allows.
    """
    # Rows are told apart by id and text, so those without an id or with a shared one are found again.
    key = F.xxhash64("doc_id", "text")
    copies = (mix_sources(docs.withColumn("doc_id", key), ("lang", "source"), {"lang": {"en": 2}}, size=1.5, least_epochs=1)
              .groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies")))
    return (docs.withColumn("_key", key).join(copies, "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))).select(*docs.columns))
