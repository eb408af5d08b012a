"""Posting lists and filter interaction, compared with filters applied one after another."""

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from tabwise.llm.filter_audit import all_orders, places, posting_lists, removed_after, text_figures, union, without


def test_galloping_equals_set_operations():
    rng = np.random.default_rng(0)
    for _ in range(300):
        a, b, c = (np.unique(rng.integers(0, rng.choice([4, 90, 5000]), rng.integers(0, 300))) for _ in range(3))
        assert (places(a, b) == np.searchsorted(b, a)).all()
        assert (without(a, b) == np.setdiff1d(a, b)).all()
        assert (union([a, b, c]) == np.unique(np.concatenate((a, b, c)))).all()
    assert len(union([])) == 0


def audit(rows: list) -> dict:
    """Outcome of each step by applying the filters in turn; rows hold part, failed filters and mark."""
    want, orders = {}, [("".join(o)) for o in permutations("ABC")]
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        total = dict.fromkeys("ABC", 0)
        for order in orders:
            left = own
            for step, f in enumerate(order):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[f] += len(gone)
                want[part, order, step + 1] = (len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(f == r[1] for r in own), sum(r[2] for r in gone))
        want |= {key: (*value, total[key[1][key[2] - 1]]) for key, value in want.items() if key[0] == part}
    return want


def test_audit_equals_filters_applied_in_every_order(spark):
    rng = np.random.default_rng(1)
    rows = [(["x", "y", ""][min(2, i % 7)], "".join(f for f, p in zip("ABC", (0.5, 0.2, 0.05)) if rng.random() < p), bool(rng.random() < 0.3)) for i in range(500)]
    docs = spark.createDataFrame([(i * 977 % 500, part or None, fails, mark or None, "clash") for i, (part, fails, mark) in enumerate(rows)],
                                 "doc_id bigint, lang string, fails string, mark boolean, part string").repartition(6)
    lists = posting_lists(docs, F.col("lang"), {f: F.col("fails").contains(f) for f in "ABC"} | {"mark": F.col("mark")})
    found = all_orders(removed_after(lists, "ABC", ["mark"]), "ABC", ["mark"]).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.mark, r.shapley) for r in found} == audit(rows)


def test_lists_join_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(5, True), (5, False), (3, True), (None, True), (None, None), (4, None)], "doc_id bigint, bad boolean")
    (row,) = posting_lists(docs.coalesce(1), F.lit("p"), {"bad": F.col("bad")}).groupBy("part").agg(
        F.sum("n_docs").alias("n"), F.sort_array(F.flatten(F.collect_list("bad"))).alias("bad")).collect()
    assert (row.n, row.bad) == (4, [-2**63, 3, 5])
    assert removed_after(posting_lists(docs.limit(0), F.lit("p"), {"bad": F.col("bad")}), ["bad"]).count() == 0


def test_text_filters_at_their_limits(spark):
    texts = {1: None, 2: "w " * 199, 3: " ".join(map(str, range(200))), 4: "a a b\tb", 5: "a a a b", 6: "A" * 3 + "b" * 97, 7: "A" * 4 + "b" * 96, 8: "50%", 9: "É" * 9}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id bigint, text string, lang string")
    found = {r.doc_id: (r.short, r.repetitive, r.capitals, r.symbols) for r in text_figures(docs).collect()}
    assert found == {1: (True, False, False, False), 2: (True, True, False, False), 3: (False, False, False, False), 4: (True, False, False, False),
                     5: (True, False, False, False), 6: (True, False, False, False), 7: (True, False, True, False), 8: (True, False, False, True),
                     9: (True, False, False, False)}
