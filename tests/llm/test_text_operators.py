"""The corpus operators against plain Python on small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwise.llm import chunks, fingerprints, language_model, languages, mixing, near_duplicates, packing, pages, repeated_substrings, vector_search
from tabwise.llm.tables import with_listed
from tabwise.llm.words import text_blocks

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, first string, spans int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rng: random.Random, n: int, language: str = "en") -> str:
    letters = {"en": "thaeinors", "xx": "zqujkwyvö"}[language]
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def texts() -> list[str | None]:
    rng = random.Random(3)
    base, shared = [sentence(rng, 60) for _ in range(6)], sentence(rng, 55)
    edited = [" ".join(w if i != k * 9 else "NEW" for i, w in enumerate(base[0].split())) for k in range(1, 5)]
    long = sentence(rng, 4000)
    return [*base, *edited, base[1], base[1].upper(), base[2] + " " + shared, shared + " " + base[3], shared + "é" + shared, long, "x " + long,
            None, "", "  \n\t", "one two", "One  two", "ab" * 300, "…", "12 34", "<|endoftext|> it's 3 o'clock.", "Σας ŒUVRE İ ñ́\x1cb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "clash", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def by_id() -> dict[int, str]:
    return {i * 3 + 1: t or "" for i, t in enumerate(texts())}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def shingles(text: str) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_listed_rows_hold_every_listed_id(spark):
    ids = spark.range(0, 60_000, 7).withColumnRenamed("id", "doc_id")
    rows = spark.range(60_000).selectExpr("nullif(id, 5) as doc_id", "'x' as text")
    found = with_listed(rows, ids).groupBy(F.coalesce(F.col("doc_id") % 7 == 0, F.lit(False)).alias("inside"), "listed").count().collect()
    counts = {(r["inside"], r["listed"]): r["count"] for r in found}
    assert counts[True, True] == ids.count() and (True, False) not in counts and counts.get((False, True), 0) < 100


def test_near_duplicate_components(docs, by_id):
    sets, label = {i: shingles(t) for i, t in by_id.items()}, {i: i for i in by_id}
    for _ in by_id:
        for a in by_id:
            for b in by_id:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), c, c == i) for i, c in label.items()}


def test_stage_drops_copies_from_four_fifths_up(spark):
    base = [f"w{k}" for k in range(204)]
    near, far = [*base[:183], *(f"x{k}" for k in range(21))], [*base[:170], *(f"y{k}" for k in range(34))]
    sets = [shingles(" ".join(t)) for t in (base, near, far)]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85 and len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((base, near, far))], "doc_id bigint, text string")
    assert {r["doc_id"] for r in near_duplicates.first_of_each_group(spark, docs, "").collect()} == {0, 2}


def test_sketch_estimate_is_close():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 5000).astype(np.uint64) * np.uint64(2)
    a, b = np.unique(values[:4000]), np.unique(values[1000:])
    sketch = lambda s: near_duplicates.registers(near_duplicates.set_minima(s)[None])
    guess, _ = near_duplicates.estimated_similarity(sketch(a), sketch(b), np.array([4000.0]), np.array([4000.0]))
    assert abs(guess[0] - 0.6) < 0.15


def test_repeated_substrings_match_a_scan(docs, by_id):
    seen: set[bytes] = set()
    want = {}
    for i, text in sorted(by_id.items()):
        data = text.encode()
        covered = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                covered[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = bytes(x for x, c in zip(data, covered) if not c)
        want[i] = (len(data), int(covered.sum()), int((np.diff(covered.astype(int)) == 1).sum() + covered[0]), hashlib.sha256(kept).hexdigest())
    found = repeated_substrings.remove_repeated_substrings(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == want


def test_stages_keep_rows_with_shared_or_missing_ids(spark):
    rng = random.Random(8)
    a, b, c, d, shared = [sentence(rng, 50) for _ in range(5)]
    rows = [(1, a), (1, a), (2, b + shared), (2, shared + c), (None, d), (None, None), (3, "short"), (3, "short")]
    rows = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = repeated_substrings.keep_first_occurrences(spark, near_duplicates.first_of_each_group(spark, rows, ""), "")
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert Counter(i for i, _ in found) == {1: 1, 2: 2, None: 2, 3: 1} and {(1, a), (None, d), (None, ""), (3, "short")} <= set(found)
    assert sum(t.count(shared) for _, t in found) == 1 and all(any(x in t for _, t in found) for x in (b, c))
    mixed = mixing.repeat_rare_sources(spark, kept, "")
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == set(found)


def test_chunks_resist_insertions_and_leave_clean_texts(docs, by_id):
    found = {r["doc_id"]: r for r in chunks.remove_repeated_chunks(docs).collect()}
    assert len(found) == len(by_id) and all(r["n_bytes"] == len(by_id[i].encode()) for i, r in found.items())
    long = [i for i, t in by_id.items() if len(t) > 10_000]
    assert found[long[0]]["n_removed"] == 0 and found[long[1]]["n_removed"] > 0.95 * found[long[1]]["n_bytes"]
    assert all(found[i]["text"] == by_id[i] for i in list(by_id)[:6])


def test_packing_round_trip(docs, by_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_sequences(docs, TOKENIZER, window=512).collect()
    covered, filled = Counter(), {}
    for r in rows:
        ids = np.array(tokenizer.encode(by_id[r["doc_id"]], add_special_tokens=False).ids + [2], "<u4")
        assert r["doc_tokens"] == len(ids) and zlib.crc32(ids[r["start"]:r["start"] + r["length"]]) == r["ids_crc32"]
        covered[r["doc_id"]] += r["length"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(covered[i] == len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in by_id.items())
    for sequence, parts in filled.items():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
        assert sum(n for _, n in parts) == 512 or sequence == max(filled)


def test_round_robin_keeps_target_shares_until_a_queue_is_empty():
    schedule = packing.Schedule([10_000, 3_000, 50], [0.5, 0.3, 0.2])
    served = schedule.after(np.arange(0, 13_051))
    assert (np.diff(served, axis=0).sum(1) == 1).all() and (np.diff(served, axis=0) >= 0).all() and served[-1].tolist() == [10_000, 3_000, 50]
    assert np.abs(served[200] - [100, 60, 40]).max() <= 2


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30, lang), lang) for i, lang in enumerate(["en", "xx"] * 40)] + [(900, None, "en"), (901, "12 %%", "xx"), (902, "thae", None), (903, "", None)]
    rows.append((904, sentence(rng, 30, "en") + " " + sentence(rng, 90, "xx"), None))
    found = {r["doc_id"]: r for r in languages.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 0).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:80])
    assert [found[i]["lang_pred"] for i in (900, 901, 903, 904)] == ["und", "und", "und", "xx"] and all(0 <= r["score"] <= 1 for r in found.values())


def test_stage_drops_languages_that_were_not_learned(spark):
    rng = random.Random(6)
    foreign = " ".join("".join(rng.choice("bcdfglmpu") for _ in range(rng.randint(2, 7))) for _ in range(60))
    rows = [(i, sentence(rng, 60, lang), lang) for i, lang in enumerate(["en", "xx"] * 40)]
    rows += [(100, foreign, None), (None, foreign, None), (0, foreign, None), (101, sentence(rng, 40, "en") + " " + sentence(rng, 40, "xx"), None),
             (None, sentence(rng, 60, "en"), None), (102, None, "en")]
    kept = languages.with_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter(r for r in rows if r[1] not in (foreign, None))


def test_text_scores(docs, by_id):
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = {i: [*words(t), None] for i, t in by_id.items()}
    counts = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["score"] < 0


def test_text_scores_learn_from_every_training_text(spark):
    """Each text goes round the same circle of words, which a single text is too short to teach."""
    circle = [a + b for a in "bcdfghklmn" for b in ("aro", "eti", "ilu", "osa")]
    rows = [(i, " ".join((circle * 17)[i % 40:i % 40 + 600])) for i in range(300)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 10, 1).where("doc_id < 10").collect()
    assert len(found) == 10 and all(r["score"] > 0.75 * r["base_score"] for r in found)


def test_attention_gradient():
    rng, model = np.random.default_rng(0), language_model.fit_model(["a b c"], epochs=0)
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    tokens, real, targets = rng.integers(0, 50, (3, 64, 2)), np.ones((3, 64), bool), rng.integers(0, 9, (3, 32))
    value = lambda: np.take_along_axis(language_model.attend(w, tokens, real)[0], targets[..., None], 2).mean()
    slope = language_model.gradient(w, tokens, real, targets)
    for name in ("query", "key", "value", "own", "out", "distance"):
        at = tuple(rng.integers(0, s) for s in w[name].shape)
        w[name][at] += 1e-5
        high = value()
        w[name][at] -= 2e-5
        low = value()
        w[name][at] += 1e-5
        assert slope[name][at] == pytest.approx((high - low) / 2e-5, rel=1e-2, abs=1e-6)


def test_fingerprints(docs, by_id):
    found, order = {r["doc_id"]: r for r in fingerprints.compare_with_edited(docs).collect()}, sorted(by_id)
    for k, i in enumerate(order):
        text, after = by_id[i], by_id[order[(k + 1) % len(order)]]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[i]["n_chars"] == len(text) and found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        assert abs(found[i]["near_edited"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.25


def test_budgets_go_to_siblings_first(spark):
    rows = [(1, "a", "x", 10.0), (2, "a", "y", 1000.0), (3, "b", "x", 1000.0)]
    leaves = spark.createDataFrame(rows, "id int, top string, leaf string, room double")
    found = {(r["top"], r["leaf"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 200).collect()}
    assert found == {("a", "x"): 10.0, ("a", "y"): 90.0, ("b", "x"): 100.0}


def test_budgets_equal_a_search_for_the_common_rate(spark):
    rng = random.Random(5)
    weights = {"top": {"a": 3.0, "d": 0.0}, "leaf": {"x": 0.0, "y": 2.5}}

    def share(nodes, given):
        """Budgets of (least, most, weight) at the rate that spends ``given``, found by bisection."""
        def take(rate):
            return [min(max(least, rate * w), most) for least, most, w in nodes]
        low, high = 0.0, 1e9
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(take(middle)) < given else (low, middle)
        return take(high)

    leaves = {(t, l): (float(rng.choice([0, 0, 20, 70])), float(rng.randint(1, 400))) for t in "abcd" for l in "xyzuv"}
    table = spark.createDataFrame([(*k, least, room) for k, (least, room) in leaves.items()], "top string, leaf string, least double, room double")
    bounds = {k: (least, max(least, room) if k[0] != "d" and k[1] != "x" else least) for k, (least, room) in leaves.items()}
    for budget in (0, 700, 1500, 2500, 1e6):
        found = {(r["top"], r["leaf"]): r["budget"] for r in mixing.leaf_budgets(table, ["top", "leaf"], weights, budget).collect()}
        tops = [[sum(b[i] for k, b in bounds.items() if k[0] == t) for i in (0, 1)] + [weights["top"].get(t, 1.0)] for t in "abcd"]
        for t, given in zip("abcd", share(tops, min(max(budget, sum(x[0] for x in tops)), sum(x[1] for x in tops)))):
            want = share([(*bounds[t, l], weights["leaf"].get(l, 1.0)) for l in "xyzuv"], given)
            assert [found[t, l] for l in "xyzuv"] == pytest.approx(want, abs=1e-3)


def test_mixture_reaches_its_targets_and_keeps_every_document(spark):
    rows = [(i, "word " * 20, "en" if i % 10 < 6 else ("de", "fr", "es", "de")[i % 10 - 6], f"s{i % 3}", 0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, "a b", "en", None, 0), (7, "c d", "en", "s1", 0), (7, "c d", "en", "s1", 0)], "doc_id bigint, text string, lang string, source string, n_chars int")
    mixed = mixing.repeat_rare_sources(spark, docs, "").groupBy("lang").count().collect()
    shares = {r["lang"]: r["count"] / sum(x["count"] for x in mixed) for r in mixed}
    assert shares == pytest.approx({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, abs=0.01)
    left_out = mixing.mix_sources(docs, ["lang"], {"lang": {"en": 0}}).collect()
    assert len(left_out) == 3003 and all((r["copies"] == 0) == (r["lang"] == "en") for r in left_out)


def test_mixture_spends_the_budget(docs, by_id):
    rows = mixing.mix_sources(docs, ["lang", "source"], size=2.0).collect()
    spent, corpus = sum(r["copies"] * r["n_tokens"] for r in rows), sum(r["n_tokens"] for r in rows)
    assert len(rows) == len(by_id) and corpus < spent <= 2 * corpus and max(r["copies"] for r in rows) <= 4
    assert all(r["copies"] >= 1 for r in mixing.mix_sources(docs, ["lang", "source"], size=1.1, least_epochs=1).collect())


def test_token_ids_are_those_of_the_tokenizer():
    encoder = packing.WordIds(TOKENIZER)
    odd = ["İ. İ, İ! x", "ß. ŉ, ǰ! ΐ.", "ΑΣ. ΣΑΣ, AΣ Σ", "a\tb\x0bc d\r\ne", "A.B. C.,!", "x!! ,,### it's 3's", "a1b x2, _y_ ½", "", None, "  \n ", *texts()]
    for block in text_blocks(pa.array(odd), 1 << 12):
        ids, counts = encoder.encode(block.data, block.offsets)
        for text, found in zip(odd[block.first:block.last], np.split(ids, np.cumsum(counts)[:-1])):
            assert found.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_small_source_gets_its_target_share(spark):
    rows = [(i, "word " * 500, "large") for i in range(120)] + [(1000, "word " * 600, "small")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = packing.pack_sequences(docs, TOKENIZER, {"large": 0.5, "small": 0.5}, window=256).where("source = 'small'").collect()
    assert sum(r["length"] for r in pieces) == 601 and max(r["sequence_id"] for r in pieces) == 4


def test_page_texts(spark):
    menu = "<nav><a href='/'>Home</a></nav>"
    html = ("<html><body>" + menu + "<div class='ad'>Buy</div><article><h1>T &amp; %d</h1><p>One\n two <b>three</b> %d<p>Four<br><div>Join our list</div>"
            "<script>var a='<p>no</p>'</script><section id='comments'><p>First!</p></section></article><footer>f</footer>")
    rows = [(i, "http://a.example/x", html % (i, i) + "<!-- %d" % i) for i in range(12)] + [(20, None, None), (21, "http://b.example", "<p>Plain &lt;text&gt;"), (22, "http://b.example", "")]
    found = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # "Join our list" recurs in a box and goes; the paragraph "Four" recurs too, but belongs to the article.
    assert found == {i: f"T & {i}\nOne two three {i}\nFour" for i in range(12)} | {20: "", 21: "Plain <text>", 22: ""}


def test_names_drop_only_their_own_element():
    page = ("<html class='no-ads'><body class='single has-sidebar menu'><div class='box cookie_banner'>We bake</div><main id='search'><article class='share'>"
            "<h2 id='search'>Methods</h2><section id='market-share'>One</section><section id='comments'>Two</section><div data-id='ad' class='ad-free'>Three</div>"
            "<div class='wide ad'>Buy</div><section class='comments'>First!</section></article></main></body></html>")
    assert pages.page_blocks(page)[0] == ["Methods", "One", "Two", "Three"]
    assert pages.page_blocks("<body class='has-sidebar'><p>Text<div id='sidebar'>Links</div>")[0] == ["Text"]
    assert pages.page_blocks("<main><article>Story</article><article class='comment'>Reply</article></main>")[0] == ["Story"]


def test_unmarked_templates_go_by_their_subtree(spark):
    """Nothing but recurrence tells this notice, which a list holds, from the text around it."""
    rows = [(i, "http://a.example/x", f"<div><div>Own {i}</div><ul class='x{i // 6}'><li>We <b>move</b></li><li>soon</li></ul></div>") for i in range(12)]
    rows += [(20 + i, f"http://{i}.example/", "<div><div>Own</div><ul class='x0'><li>We <b>move</b></li><li>soon</li></ul></div>") for i in range(12)]
    found = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Own {i}" for i in range(12)} | {20 + i: "Own\nWe move\nsoon" for i in range(12)}


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)] + [(300, [0.5] * 8), (301, [0.5] * 8), (302, None), (303, [None] * 8), (304, [math.nan] * 8)]
    found = vector_search.nearest_by_inner_product(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors[:302]}
    want = set()
    for q in range(0, 301, 50):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(ranked)}
    assert set(map(tuple, found)) == want


def test_queries_that_share_an_id_get_a_list_each(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2.0, 0.0]), (2, [0.0, 2.0])]
    found = vector_search.nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=1, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicates.near_duplicate_groups, repeated_substrings.remove_repeated_substrings, chunks.remove_repeated_chunks, fingerprints.compare_with_edited,
                     lambda d: packing.pack_sequences(d, TOKENIZER), lambda d: mixing.mix_sources(d, ["lang"]), lambda d: languages.predict_languages(d, F.lit(True)),
                     lambda d: language_model.score_texts(d, F.lit(True))):
        assert operator(none).count() == 0
    assert pages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert vector_search.nearest_by_inner_product(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_encoding_many_texts_takes_little_memory():
    """The texts are strings of random letters, made up for this test."""
    import tracemalloc

    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(3000)]
    texts = pa.array([" ".join(rng.choices(vocabulary, k=400)) for _ in range(2500)])
    encoder = packing.WordIds(TOKENIZER)
    tracemalloc.start()
    counts = np.concatenate([n for _, _, n in encoder.encode_column(texts)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) == 2500 and counts.min() > 400 and peak < 80 << 20
