"""Views for running the permit office: open work and its age, contractors as
they stood on a date, status changes, lags from planning to permits, spellings
of names, and intake per weekday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import to_timestamp_value
from tessera.plans.history import contractor_history
from tessera.plans.warehouse import DEFAULT_AS_OF, Warehouse, stage_permits, stage_planning
from tessera.sources.feeds import read_feed


def _staged_permits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_permits(read_feed(spark, tables_dir, "permit_applications"), to_timestamp_value(DEFAULT_AS_OF))


def _staged_planning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_planning(read_feed(spark, tables_dir, "planning_applications"), to_timestamp_value(DEFAULT_AS_OF))


def permit_backlog_by_status(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 4, 10)) -> DataFrame:
    """Open permits per status and month of processing, with their mean and greatest age in days.

    A permit counts once, by its row with the smallest status and date.
    """
    permits = _staged_permits(spark, tables_dir).groupBy("permit_number").agg(
        F.min(F.struct("application_status", "processed_date")).alias("_row")
    ).select("_row.*")
    age = F.datediff(F.lit(as_of), "processed_date")
    return permits.where(F.col("application_status") != "Closed").groupBy(
        "application_status", F.date_format("processed_date", "yyyy-MM").alias("year_month")
    ).agg(
        F.count(F.lit(1)).alias("permits"), F.avg(age).alias("mean_age_days"), F.max(age).alias("oldest_age_days")
    )


def contractor_history_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2023, 6, 15)) -> DataFrame:
    """The version of each contractor that held on ``as_of``; on the day of a change, the new one."""
    day = F.lit(as_of)
    return contractor_history(spark, tables_dir).where(
        (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    ).drop("is_current")


def permit_contractor_at_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each permit and contractor with the contractor's open permits on the day of processing.

    Versions are looked up once for each contractor and day, so a contractor
    with a large share of the permits spreads over its days.
    """
    wh = Warehouse(spark, tables_dir)
    key = ["contractor_name", "contractor_address", "processed_date"]
    permits = wh.permit_staging.select("permit_number", *key).distinct()
    days = wh.permit_staging.where(F.col("contractor_name").isNotNull()).select(*key).distinct()
    versions = contractor_history(spark, tables_dir)
    held = days.join(
        versions,
        (days["contractor_name"] == versions["contractor_co"])
        & days["contractor_address"].eqNullSafe(versions["contractor_address"])
        & (versions["valid_from"] <= days["processed_date"])
        & (versions["valid_to"].isNull() | (versions["valid_to"] > days["processed_date"])),
    ).select(*[days[c].alias(f"_{c}") for c in key], F.col("curr_permits").alias("open_permits"),
             F.col("valid_from").alias("version_from"))
    return wh.finish("permit_contractors", permits.join(
        held,
        (F.col("contractor_name") == F.col("_contractor_name"))
        & F.col("contractor_address").eqNullSafe(F.col("_contractor_address"))
        & (F.col("processed_date") == F.col("_processed_date")),
        "left",
    ).select("permit_number", *key, "open_permits", "version_from"))


def planning_to_permit_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a parcel's first planning approval to its next permit, per neighborhood."""
    approved = _staged_planning(spark, tables_dir).where(F.col("parcel_name").isNotNull()).groupBy("parcel_name").agg(
        F.min("approval_date").alias("approval"), F.min("neighborhood").alias("neighborhood")
    ).where(F.col("approval").isNotNull())
    permits = _staged_permits(spark, tables_dir).select(
        F.col("parcel_number").alias("parcel_name"), "processed_date").distinct()
    lags = approved.join(permits, "parcel_name", "left").groupBy("parcel_name", "neighborhood", "approval").agg(
        F.min(F.when(F.col("processed_date") >= F.col("approval"), F.datediff("processed_date", "approval"))).alias("lag"))
    # The exact percentile keeps a count for each different lag, and lags are days of a few years.
    return lags.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("approved_parcels"), F.count("lag").alias("permitted_parcels"),
        F.avg("lag").alias("mean_days"), F.percentile("lag", 0.5).alias("median_days"), F.max("lag").alias("max_days"),
    )


def permit_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of status between exports, and how many days permits had the old status."""
    shown = read_feed(spark, tables_dir, "permit_applications").groupBy("permit_number", "exported_at").agg(
        F.min("application_status").alias("to_status"))
    by_export = Window.partitionBy("permit_number").orderBy("exported_at")
    runs = shown.withColumn("_before", F.lag("to_status").over(by_export)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("to_status")))
    days = F.datediff("exported_at", F.lag("exported_at").over(by_export))
    changes = runs.select("permit_number", F.col("_before").alias("from_status"), "to_status", days.alias("days")).where(
        F.col("from_status").isNotNull())
    per_permit = changes.groupBy("permit_number", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("days").alias("total"), F.max("days").alias("most"))
    return per_permit.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("changes"), F.count(F.lit(1)).alias("permits"),
        (F.sum("total") / F.sum("n")).alias("mean_days"), F.max("most").alias("max_days"),
    )


def owner_name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of an owner or applicant, with the most used one that differs only in case or spaces."""
    names = _staged_permits(spark, tables_dir).select(F.col("property_owner_name").alias("spelling")).unionByName(
        _staged_planning(spark, tables_dir).select(F.col("applicant").alias("spelling")))
    uses = names.where(F.trim("spelling") != "").groupBy("spelling").agg(F.count(F.lit(1)).alias("uses"))
    # Only the different spellings of one name share a window, not their uses.
    alike = Window.partitionBy(F.upper(F.trim(F.regexp_replace("spelling", " +", " "))))
    return uses.select(
        "spelling", F.min(F.struct(-F.col("uses"), "spelling")).over(alike)["spelling"].alias("standard_name"),
        "uses", F.count(F.lit(1)).over(alike).alias("spellings"),
    )


def weekday_workload_by_quarter(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2022, 1, 1),
                                last: dt.date = dt.date(2024, 4, 10)) -> DataFrame:
    """Permits and planning applications that came in per weekday and quarter, over all its calendar days."""
    def arrivals(staged: DataFrame, key: str, date: str, kind: str) -> DataFrame:
        return staged.groupBy(key).agg(F.min(date).alias("day")).where(F.col("day").between(first, last)).groupBy(
            "day").agg(F.count(F.lit(1)).alias(kind))

    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.lit(1).alias("days"))
    days = calendar.unionByName(
        arrivals(_staged_permits(spark, tables_dir), "permit_number", "processed_date", "permits"), allowMissingColumns=True,
    ).unionByName(
        arrivals(_staged_planning(spark, tables_dir), "application_number", "application_date", "applications"),
        allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("days", "permits", "applications")}
    return days.groupBy(
        F.concat(F.year("day"), F.lit("-Q"), F.quarter("day")).alias("year_quarter"), F.date_format("day", "EEEE").alias("day_of_week")
    ).agg(
        *[value.alias(name) for name, value in total.items()],
        (total["permits"] / total["days"]).alias("mean_permits"), (total["applications"] / total["days"]).alias("mean_applications"),
    )


def permit_issue_chances(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 4, 10),
                         horizons: tuple[int, ...] = (7, 30, 60, 90, 180, 365)) -> DataFrame:
    """Chance that a permit is issued within so many days of processing, per type, for applicants who ask how long it takes.

    A permit counts once, by its row with the earliest dates, and for the
    horizons that have passed by ``as_of``. Permits without an issue date
    count as not issued.
    """
    columns = ["processed_date", "issue_permit_date", "application_type", "plan_review_type"]
    nulls_last = [part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    permits = _staged_permits(spark, tables_dir).groupBy("permit_number").agg(F.min(F.struct(*nulls_last)).alias("_row")).select("_row.*")
    passed = F.filter(F.array(*map(F.lit, horizons)), lambda days: days <= F.datediff(F.lit(as_of), "processed_date"))
    return permits.withColumn("days", F.explode(passed)).groupBy("application_type", "plan_review_type", "days").agg(
        F.count(F.lit(1)).alias("permits"), F.count_if(F.datediff("issue_permit_date", "processed_date") <= F.col("days")).alias("issued")
    ).withColumn("chance", F.col("issued") / F.col("permits"))


def applicant_current_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open permits and planning applications of every applicant in either feed.

    An applicant is a name, address and parcel, each of which may be missing.
    Planning applications count for the name and address, whatever the parcel;
    without both there are none.
    """
    who = ["property_owner_name", "applicant_address", "parcel_number"]
    permits = _staged_permits(spark, tables_dir).withColumnRenamed("permit_address", "applicant_address")
    planning = _staged_planning(spark, tables_dir).select(
        F.col("applicant").alias(who[0]), F.col("address").alias(who[1]), F.col("parcel_name").alias(who[2]), "application_number")
    is_open = ~F.col("application_status").eqNullSafe("Closed")
    found = permits.select(*who, F.when(is_open, F.col("permit_number")).alias("_open")).unionByName(planning.select(*who), allowMissingColumns=True)
    filed = planning.groupBy(*who[:2]).agg(F.count_distinct("application_number").alias("_filed"))
    return found.groupBy(*who).agg(F.count_distinct("_open").alias("curr_permits")).join(filed, who[:2], "left").select(
        *who, "curr_permits", F.coalesce("_filed", F.lit(0)).alias("curr_plan_permits"))
