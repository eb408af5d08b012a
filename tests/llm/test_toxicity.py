"""Toxicity scores on made-up texts, and their n-grams against plain Python."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabwise.llm.toxicity import LENGTHS, fit_logistic, present_ngrams, toxicity_scores
from tabwise.llm.words import text_blocks

DOCS = "doc_id bigint, text string, toxic string"


def test_ngrams_are_those_of_each_text_alone():
    texts = ["abcab cabc", "", "ab", None, "ABCAB\tCABC", "ééé abc"]
    (block,) = text_blocks(pa.array(texts))
    text, ngram = present_ngrams(block.data, block.offsets)
    plain = [{raw[i:i + n] for n in LENGTHS for i in range(len(raw) - n + 1)}
             for raw in ((t or "").lower().replace("\t", " ").encode() for t in texts)]
    assert np.bincount(text, minlength=len(texts)).tolist() == [len(x) for x in plain]
    assert set(ngram[text == 0]) == set(ngram[text == 4])


def test_logistic_weights_satisfy_the_optimum():
    rng = np.random.default_rng(0)
    table = rng.random((200, 5)) < 0.4
    toxic = (table[:, 0] | (rng.random(200) < 0.1)).astype(float)
    scale = np.array([2.0, -1.0, 0.5, 1.0, 3.0])
    weights, intercept = fit_logistic(*np.nonzero(table), scale, toxic)
    error = toxic - 1 / (1 + np.exp(-(table * scale @ weights + intercept)))
    assert np.allclose((table * scale).T @ error, 3.0 * weights, atol=1e-2) and abs(error.sum()) < 1e-2


def corpus(n: int) -> list:
    """Random words; every fourth text also holds an invented insult."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(300)]
    return [(i, " ".join([*rng.choice(words, 40), "Zorgwick" if i % 4 == 0 else "garden", *rng.choice(words, rng.integers(0, 40))]), "x") for i in range(n)]


def test_held_out_texts_are_told_apart_and_every_row_gets_a_score(spark):
    rows = corpus(400)
    odd = [(1000, None, "x"), (1001, "", "x"), (None, "zorgwick", "x"), (0, "garden", "x"), (1002, "zorgwick " * 30_000, "x")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "x") for i, _, _ in rows[1:]] + [(5, None, "x"), (None, 1, "x"), (7, 9, "x")],
                                   "doc_id bigint, toxic int, text string")
    found = toxicity_scores(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.score <= 1 for r in found)
    held_out = [(r.doc_id, r.score) for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 1]
    assert all((s > 0.5) == (i % 4 == 0) for i, s in held_out)
    score = {r.doc_id: r.score for r in found}
    assert score[1000] == score[1001] and score[None] > 0.5 and score[1002] > 0.5


def test_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame(corpus(8), DOCS)
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity_scores(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert all(r.score < 0.3 for r in toxicity_scores(docs, labels, F.lit(True)).collect())
    assert toxicity_scores(docs.limit(0), labels, F.lit(True)).count() == 0
