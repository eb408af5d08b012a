"""Document fingerprints by one-permutation MinHash, in column expressions only.

Each five-word shingle is hashed once.  The top bits of the hash name one of 128
bins, and a bin keeps its smallest hash.  An empty bin takes over the value of
another one, picked by a hash of both bin numbers among those that are filled
(densification); two documents pick alike, so their agreement stays unbiased.
The low eight bits of all bins make up the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.tables import read_documents

BINS = 128
BIN_SHIFT = 56
KEPT_BITS = 8
SHINGLE_WORDS = 5


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of the string column ``text`` as ``name``: 256 hex digits, or none for a text without words.

    A text of fewer than five words has one shingle, all of them.
    """
    words = F.filter(F.split(F.lower(text), r"[ \t\n\u000b\f\r]+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    word, n = F.col("_words"), F.size("_words")
    full = F.transform(F.slice(word, 1, F.greatest(n - SHINGLE_WORDS + 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, *[F.get(word, i + k) for k in range(1, SHINGLE_WORDS)]))
    shingles = F.when(n >= SHINGLE_WORDS, full).when(n > 0, F.array(F.xxhash64(word))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_hashes", F.sort_array(F.transform(shingles, lambda h: h.bitwiseAND(F.lit(2**63 - 1)))))
    bin_of = lambda h: F.shiftright(h, BIN_SHIFT)
    smallest = F.filter("_hashes", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(F.col("_hashes"), i - 1))))
    df = df.withColumn("_filled", smallest).withColumn("_bins", F.transform("_filled", bin_of))

    def value(bin_: Column) -> Column:
        at = F.array_position("_bins", bin_)
        other = F.array_min(F.transform("_filled", lambda h: F.struct(F.xxhash64(bin_, bin_of(h)).alias("order"), h.alias("h"))))["h"]
        return F.when(at > 0, F.get("_filled", (at - 1).cast("int"))).otherwise(other)

    low = lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))), 2, "0")
    packed = F.array_join(F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")), lambda b: low(value(b))), "")
    return df.withColumn(name, F.when(F.size("_filled") > 0, F.lower(packed)).otherwise("")).drop("_words", "_hashes", "_filled", "_bins")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles: equal bins, less those that agree in eight bits by chance."""
    digits = KEPT_BITS // 4
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                            lambda i: F.substring(F.col(a), i * digits + 1, F.lit(digits)) == F.substring(F.col(b), i * digits + 1, F.lit(digits)))) / BINS
    chance = 2.0**-KEPT_BITS
    return (F.when((F.col(a) == "") | (F.col(b) == ""), (F.col(a) == F.col(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add values of the next row in order of ``key``, as ``columns`` (new name: column); the last row gets the first one's.

    The key's range is cut into spans of about equal row counts.  Each span also receives a copy of the row that
    follows it, so all spans are handled on their own.
    """
    spans = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.min(key).alias("low"), F.percentile_approx(key, [i / spans for i in range(1, spans)], 10 * spans).alias("cuts")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c > found["low"]})
    starts = F.array(*[F.lit(c).cast("bigint") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    span = F.size(F.filter(starts, lambda c: c <= F.col(key)))
    place = lambda span, copy, wrapped: F.struct(span.cast("int").alias("span"), F.lit(copy).alias("copy"), wrapped.alias("wrapped"))
    first = F.col(key) == F.lit(found["low"])
    copies = (F.when(first, F.array(place(span, False, F.lit(False)), place(F.lit(len(cuts)), True, F.lit(True))))
              .when(F.array_contains(starts, F.col(key)), F.array(place(span, False, F.lit(False)), place(span - 1, True, F.lit(False))))
              .otherwise(F.array(place(span, False, F.lit(False)))))
    order = Window.partitionBy("_at.span").orderBy("_at.wrapped", key, "_at.copy")
    return (df.withColumn("_at", F.explode(copies)).select("*", *[F.lead(c).over(order).alias(name) for name, c in columns.items()])
            .where("not _at.copy").drop("_at"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose last quarter is replaced by the start of the next document.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty.  Returns ``near_edited`` and ``near_next``, the
    likeness of each document to its edited text and to the next document, beside the fingerprints.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = with_next(with_fingerprint(texts, "text", "fingerprint"), "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    texts = texts.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    return (with_fingerprint(texts, "edited", "edited_fingerprint")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next")))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried on an edited copy of each."""
    return compare_with_edited(read_documents(spark, base_dir))
