"""CSV feeds, table writes, and generic dimension maintenance."""

import tempfile

from tessera.operators.dimensions import insert_if_absent, upsert
from tessera.sources.feeds import read_feed, read_feed_csv, write_table


def test_csv_round_trip(spark, sf0001):
    raw = read_feed(spark, sf0001, "housing_monthly")
    folder = tempfile.mkdtemp(prefix="tessera-csv-")
    raw.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(f"{folder}/housing")
    back = read_feed_csv(spark, f"{folder}/housing", "housing_monthly")
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    write_table(back, f"{folder}/staged")
    assert spark.read.parquet(f"{folder}/staged").count() == raw.count()


def _dim(spark, rows):
    # Dimension rows made up for the test.
    return spark.createDataFrame(rows, "id long, name string, addr string, n long")


def test_insert_if_absent_keeps_ids_and_null_keys(spark):
    target = _dim(spark, [(1, "A", "x", 1), (2, "B", None, 5)])
    source = _dim(spark, [(0, "A", "x", 9), (0, "C", "y", 3), (0, "C", "y", 1), (0, "B", None, 5)])
    rows = [(r["name"], r["addr"], r["n"], r["id"]) for r in
            insert_if_absent(target, source, ["name", "addr"], "id", ["n"]).collect()]
    assert ("A", "x", 1, 1) in rows and ("B", None, 5, 2) in rows
    assert len([r for r in rows if r[0] == "B"]) == 2
    assert [r[2] for r in rows if r[0] == "C"] == [1]
    assert sorted(r[3] for r in rows) == [1, 2, 3, 4]


def test_upsert_overwrites_listed_columns(spark):
    target = _dim(spark, [(1, "A", "x", 1), (2, "B", "z", 5)])
    source = _dim(spark, [(0, "A", "x", 7), (0, "D", "w", 2)])
    out = {(r["name"], r["addr"]): (r["id"], r["n"]) for r in upsert(target, source, ["name", "addr"], ["n"], "id", ["n"]).collect()}
    assert out == {("A", "x"): (1, 7), ("B", "z"): (2, 5), ("D", "w"): (3, 2)}
