"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of input tables.  What it returns is written as Parquet and read again, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.llm.languages import with_known_language
from tabwise.llm.mixing import repeat_rare_sources
from tabwise.llm.near_duplicates import first_of_each_group
from tabwise.llm.packing import pack_for_training
from tabwise.llm.repeated_substrings import keep_first_occurrences
from tabwise.llm.tables import read_documents, saved

STAGES = [
    ("known languages", with_known_language),
    ("near duplicates", first_of_each_group),
    ("repeated passages", keep_first_occurrences),
    ("source mixture", repeat_rare_sources),
    ("packed sequences", pack_for_training),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_documents(spark, base_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir))
    return docs
