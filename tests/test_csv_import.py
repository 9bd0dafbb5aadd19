"""Comma-separated exports as they come: columns in any order, text with commas, quotes and line breaks."""

import csv

import pytest

from tessera.sources.feeds import import_csv_feeds, read_feed, read_feed_csv

# Made-up values that a careless reader changes.
TEXTS = ["a,b", 'say "hi"', "back\\slash", 'ends with \\"', "two\nlines", "dos\r\nlines", "old\rmac", "  edges ", "007", "NA", "null", "ü 𝄞 日本", "'", '"', "", None]


def export(path, columns, rows, line_end="\n", bom=False):
    with open(path, "w", newline="", encoding="utf-8-sig" if bom else "utf-8") as out:
        writer = csv.DictWriter(out, columns, extrasaction="ignore", lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def exports(tmp_path):
    rows = [{"title": t or f"t{i}", "format": t, "game_pub": f"{t}", "distributor": t, "release_year": i or None, "note": t} for i, t in enumerate(TEXTS)]
    columns = ["title", "format", "game_pub", "distributor", "release_year"]
    folder = tmp_path / "csv" / "game_adaptations.csv"
    folder.mkdir(parents=True)
    export(folder / "a.csv", columns, rows)
    export(folder / "b.csv", ["note", *reversed(columns)], rows, "\r\n")
    export(folder / "c.csv", [*columns[2:], "note", *columns[:2]], rows, bom=True)
    export(folder / "d.csv", columns, [])
    return tmp_path / "csv", rows


def test_files_with_different_headers_come_back_exactly(spark, exports):
    folder, rows = exports
    got = read_feed_csv(spark, str(folder / "game_adaptations.csv"), "game_adaptations").collect()
    want = [(r["title"], r["format"] or None, r["game_pub"] or None, r["distributor"] or None, r["release_year"]) for r in rows] * 3
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_feeds_change_together_or_not_at_all(spark, exports, tmp_path):
    folder, rows = exports
    tables, names = str(tmp_path / "tables"), ["game_adaptations", "workforce_monthly"]
    good = "year,month,total_workforce\n2023,May,120\n"
    (folder / "workforce_monthly.csv").write_text(good)
    import_csv_feeds(spark, str(folder), tables, names)

    export(folder / "game_adaptations.csv" / "e.csv", ["title", "format", "game_pub", "distributor", "release_year"], rows)
    for bad, message in (("year,month\n2024,May\n", "total_workforce"), ("year,month,total_workforce\n2024,May\n", "MALFORMED")):
        (folder / "workforce_monthly.csv").write_text(bad)
        with pytest.raises(Exception, match=message):
            import_csv_feeds(spark, str(folder), tables, names)
        assert read_feed(spark, tables, "game_adaptations").count() == 3 * len(rows)
        assert [tuple(r) for r in read_feed(spark, tables, "workforce_monthly").collect()] == [(2023, "May", 120)]

    (folder / "workforce_monthly.csv").write_text(good.replace("120", "130"))
    import_csv_feeds(spark, str(folder), tables, names)
    assert read_feed(spark, tables, "game_adaptations").count() == 4 * len(rows)
    assert read_feed(spark, tables, "workforce_monthly").first().total_workforce == 130


@pytest.mark.parametrize("size", [7, 64, 1000])
def test_many_tasks_read_one_file(spark, exports, size):
    folder, rows = exports
    # Made-up text that is longer than a block, and looks like records.
    rows = rows + [{**rows[0], "distributor": 'x"\n"a","b"\n,' * 20}, *rows]
    file = folder / "game_adaptations.csv"
    export(file / "a.csv", ["title", "format", "game_pub", "distributor", "release_year"], rows)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        read = read_feed_csv(spark, str(file / "a.csv"), "game_adaptations")
        assert read.rdd.getNumPartitions() > 1
        got = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [(r["title"], r["format"] or None, r["game_pub"] or None, r["distributor"] or None, r["release_year"]) for r in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
