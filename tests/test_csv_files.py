"""CSV files come back as they were, and records that don't fit are set aside.  All values are made up for the tests."""

from pyspark.sql import types as T

from tabwise.sources.csv_files import read_csv, write_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("x", T.DoubleType())])


def test_text_comes_back_unchanged(spark, tmp_path):
    texts = ["a,b", 'say "hi"', '"', '""', "two\nlines", "cr\r\nlf", "lone\rcr", "back\\slash", 'mixed \\" , \n"', " spaces ", "'", "#no comment", "na", "NA ", " ", "ünï ☃", "\\", ",", "tab\t"]
    rows = [(i, t, i / 3) for i, t in enumerate(texts)] + [(100, None, None), (2**63 - 1, "x", 1e-300), (None, "y", -0.1)]
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "t"))
    found, rejected = read_csv(spark, str(tmp_path / "t"), SCHEMA)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
    assert rejected.count() == 0 and found.schema == SCHEMA


def test_missing_values_and_rejected_records(spark, tmp_path):
    lines = ["id,text,x", '1,NA,""', '2,"NA",NA', "3,,.5", "4,fine,1e3", "5,short", "6,too,1,long", "x7,word,1", "8,unit,1d", '9,"a, ""b""", 2', "", "10,last,2"]
    (tmp_path / "t.csv").write_text("\n".join(lines) + "\n")
    found, rejected = read_csv(spark, str(tmp_path / "t.csv"), SCHEMA)
    assert [tuple(r) for r in found.collect()] == [(1, None, None), (2, None, None), (3, None, 0.5), (4, "fine", 1000.0), (10, "last", 2.0)]
    assert {(r.record.strip(), r.reason) for r in rejected.collect()} == {
        ("5,short", "wrong number of fields"), ("6,too,1,long", "wrong number of fields"), ("x7,word,1", "not a number: id"),
        ("8,unit,1d", "not a number: x"), ('9,"a, ""b""", 2', "not a number: x")}
