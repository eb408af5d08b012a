"""Reading inputs and keeping intermediate tables where every executor can reach them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwise.session import ensure_checkpoint_dir, ship_package
from tabwise.sources.tables import table_path


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on it,
    and a table used several times is computed once.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


LISTED_BITS = 1 << 25


def with_listed(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``listed``: false only for rows of ``df`` whose ``doc_id`` is not in ``ids``.

    Rows that are not listed can skip a join with ``ids``, so their texts need not be shuffled.  The ids are hashed into a bit map
    of 4 MB at most, whatever their number.  Where it fills up, more rows are listed in vain.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(LISTED_BITS))
    # Functions of bit maps count from 1, and each map holds 32,768 bits.
    maps = (ids.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id")).select((place + 1).alias("at"))
            .groupBy(F.bitmap_bucket_number("at").alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits")))
    own = df.withColumn("_at", F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(LISTED_BITS)) + 1).withColumn("_map", F.bitmap_bucket_number("_at"))
    position = F.bitmap_bit_position("_at")
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce((F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1), F.lit(False)) & F.col("doc_id").isNotNull()
    return own.join(F.broadcast(maps), "_map", "left").select(*df.columns, listed.alias("listed"))


def with_parts(docs: DataFrame) -> DataFrame:
    """Add ``part``, which tells the different texts of one ``doc_id`` apart, and ``shared``: whether the id has several rows.

    Rows with equal id and text get the same part.  It is 0 where the id is null or has one text only.
    """
    # Written first, so that texts need not be shuffled for the few ids that occur more than once.
    ids = saved(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if ids.isEmpty():
        return docs.withColumn("part", F.lit(0).cast("bigint")).withColumn("shared", F.lit(False))
    digest = F.xxhash64("text").alias("digest")
    texts = docs.select("doc_id", digest).join(ids, "doc_id", "left_semi").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")) - 1
    parts = saved(texts.withColumn("part", place.cast("bigint")))
    return (docs.select("*", digest).join(parts, ["doc_id", "digest"], "left")
            .select(*docs.columns, F.coalesce("part", F.lit(0)).alias("part"), F.col("part").isNotNull().alias("shared")))


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and ``part`` of what ``with_parts`` returns; rows without an id all stay."""
    return docs.where("not shared").unionByName(docs.where("shared").dropDuplicates(["doc_id", "part"]))


def in_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """Run ``function`` over the Arrow record batches of each partition, with this package on every worker."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in rows sorted by it, each as one table."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        values = rest[key].to_numpy()
        cuts = (values[1:] != values[:-1]).nonzero()[0] + 1
        first = 0
        for cut in cuts.tolist():
            yield rest.slice(first, cut - first)
            first = cut
        rest = rest.slice(first)
    if rest is not None:
        yield rest
