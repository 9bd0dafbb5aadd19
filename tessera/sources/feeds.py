"""Explicit schemas of the nine raw feeds and their batch and stream readers.

A feed lives as ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files), or where an import of comma-separated exports has put it. Reading with a declared schema keeps types fixed whatever the files
hold and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.csv_records import read_records
from tessera.sources.published import new_folder, publish, published_path

_V_COLUMNS = ", ".join(f"v{i} double" for i in range(1, 29))

FEED_SCHEMAS: dict[str, str] = {
    "permit_applications": (
        "permit_number string, application_type string, plan_review_type string, "
        "project_name string, permit_address string, parcel_number string, "
        "parcel_owner_name string, property_owner_name string, square_footage double, "
        "neighborhood string, contractor_name string, contractor string, "
        "contractor_address string, commissioner_district string, "
        "mainstreet_district string, estimated_cost double, application_status string, "
        "processed_date string, issue_permit_date string, exported_at timestamp_ntz"
    ),
    "planning_applications": (
        "application_number string, application_name string, applicant string, "
        "address string, parcel_id string, commissioner_district string, "
        "mainstreet_district string, application_description string, "
        "neighborhood string, application_status string, application_date string, "
        "approval_date string, last_action_date string, exported_at timestamp_ntz"
    ),
    "housing_monthly": (
        "year int, month string, homes_for_sale int, median_sale_price decimal(18,2), "
        "num_homes_sold int"
    ),
    "workforce_monthly": "year int, month string, total_workforce int",
    "daily_returns": (
        "ticker string, trade_date string, year int, weekday string, open double, "
        "close double, volume bigint, daily_return double"
    ),
    "card_transactions": f"id bigint, {_V_COLUMNS}, amount double, class int",
    "game_films": (
        "title string, rel_date string, rel_month string, wwbo double, "
        "rotten_tomatoes double, metacritic double, distributor string, game_pub string"
    ),
    "best_selling_games": (
        "rank bigint, title string, sales bigint, series string, platform string, "
        "rel_date string, rel_month string, game_dev string, game_pub string, movie string"
    ),
    "game_adaptations": (
        "title string, format string, game_pub string, distributor string, release_year int"
    ),
}


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema: what was last imported, or else the feed's own file."""
    path = published_path(spark, tables_dir, name) or feed_path(tables_dir, name)
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)


def read_feed_stream(
    spark: SparkSession, source_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream read of a feed: every ``<name>*.parquet`` file landing in ``source_dir``.

    A tables folder holds ``<name>.parquet``, as one file or a folder of part
    files; an export folder may hold one of them per export run. ``max_files`` bounds the files taken per micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


#: Text in quotes keeps commas and line breaks, a quote in it is doubled, and a damaged record is an error.
_RECORD_OPTIONS = {"multiLine": "true", "lineSep": "\n", "quote": '"', "escape": '"', "mode": "FAILFAST"}
_CSV_OPTIONS = {"header": True, **_RECORD_OPTIONS}


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a path by the column names in their first line."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    files = sorted(r.path for r in listed.collect())

    def header(file: str) -> tuple[str, ...]:
        return tuple(c.removeprefix("\ufeff").strip(" ").lower() for c in spark.read.options(**_CSV_OPTIONS).csv(file).columns)

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            found.setdefault(names, []).append(file)
    return found


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed exported as comma-separated text, one file or a folder of them, typed by the feed's schema.

    Large files are read by many tasks. Each file's columns are found by the names in its header, in any order;
    others are left out, and a missing one is an error. Text stays as it is, but
    empty text is NULL. So are values that do not fit their type. Lines may end
    in ``\\r\\n``; a last value then loses a ``\\r`` at its own end.
    """
    fields = StructType.fromDDL(FEED_SCHEMAS[name]).fields
    parts = []
    for header, files in _headers(spark, path).items():
        columns = [c.rstrip("\r") for c in header]
        if missing := [f.name for f in fields if f.name not in columns]:
            raise ValueError(f"{files[0]} lacks columns of {name}: {', '.join(missing)}")
        record = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(columns))), _RECORD_OPTIONS)
        text = read_records(spark, files).select(F.inline(F.array(record)))
        if header[-1].endswith("\r"):
            text = text.withColumn(f"c{len(columns) - 1}", F.regexp_replace(f"c{len(columns) - 1}", r"\r\z", ""))
        parts.append(text.select(*[F.nullif(F.col(f"c{columns.index(f.name)}"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], FEED_SCHEMAS[name])


def import_csv_feeds(spark: SparkSession, csv_dir: str, tables_dir: str, names: list[str]) -> None:
    """Replace feeds of ``tables_dir`` by the exports ``<csv_dir>/<name>.csv`` (files or folders), for jobs to read.

    The feeds change together once all are written. If any export lacks a column
    or is damaged, all feeds stay as they were.
    """
    exports = {name: read_feed_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name) for name in names}
    folder = new_folder(tables_dir, "import")
    for name, rows in exports.items():
        write_table(rows, feed_path(folder, name))
    publish(spark, tables_dir, {name: feed_path(folder, name) for name in names})


def write_table(df: DataFrame, target: str, mode: str = "overwrite", jdbc_properties: dict | None = None) -> None:
    """Replace (or append to) a table: a Parquet folder, or a database table for ``jdbc:`` targets.

    For a database, ``target`` is ``jdbc:<url>#<table>`` and ``jdbc_properties``
    carries the driver and credentials.
    """
    if target.startswith("jdbc:"):
        url, _, table = target.partition("#")
        df.write.jdbc(url, table, mode=mode, properties=jdbc_properties or {})
    else:
        df.write.mode(mode).parquet(target)
