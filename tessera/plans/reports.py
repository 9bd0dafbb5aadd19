"""The warehouse's reports and the jobs that build and print them.

Report functions take warehouse tables; the ``(spark, tables_dir)`` jobs at
the end build the warehouse they need and return one table or report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import previous_years_window
from tessera.plans.lasting import LastingWarehouse
from tessera.plans.warehouse import DEFAULT_AS_OF, Warehouse, permit_staging_report, stage_monthly
from tessera.session import shared_root

COMMERCIAL = ["Commercial"]
RESIDENTIAL = ["Residential 1/2", "Residential 3 or more"]
REVIEW_TYPES = ["Commercial", "Residential 1/2", "Residential 3 or more"]


def neighborhood_ranking(
    permit_days: DataFrame, attributes: DataFrame, review_types: list[str], as_of: dt.date, count_col: str,
) -> DataFrame:
    """Bridge rows of the last complete year per location-dimension neighborhood, ranked.

    ``permit_days`` are bridge rows (permit_number, processed_date);
    ``attributes`` one row per permit with its review type and location.
    Rows are counted per permit first, so the join sees one row per permit.
    """
    lo, hi = previous_years_window(as_of, 1)
    per_permit = permit_days.where(F.col("processed_date").between(lo, hi)).groupBy("permit_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    f = attributes.where(F.col("plan_review_type").isin(review_types) & F.col("has_location")).select(
        "permit_number", F.col("location_neighborhood").alias("neighborhood")
    )
    counts = per_permit.join(f, "permit_number").groupBy("neighborhood").agg(
        F.sum("n").cast("bigint").alias(count_col)
    )
    # One row per neighborhood: the ranking window sees the city's neighborhoods only.
    rank = F.rank().over(Window.orderBy(F.col(count_col).desc()))
    return counts.select("neighborhood", count_col, rank.cast("int").alias("neighborhood_rank"))


def top_contractor_types(permit_days: DataFrame, attributes: DataFrame, as_of: dt.date, n: int = 10) -> DataFrame:
    """Hires per (contractor type, review type) last year; top ``n`` ranks per review type."""
    lo, hi = previous_years_window(as_of, 1)
    per_permit = permit_days.where(F.col("processed_date").between(lo, hi)).groupBy("permit_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    f = attributes.where(F.col("has_contractor") & F.col("plan_review_type").isin(REVIEW_TYPES)).select(
        "permit_number", "contractor_type", "plan_review_type"
    )
    counts = per_permit.join(f, "permit_number").groupBy("contractor_type", "plan_review_type").agg(
        F.sum("n").cast("bigint").alias("total_hires")
    )
    rank = F.rank().over(Window.partitionBy("plan_review_type").orderBy(F.col("total_hires").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select(
        "contractor_type", "plan_review_type", "total_hires", "rank"
    )


def housing_vs_development(
    housing_rows: DataFrame, daily_counts: DataFrame, as_of: dt.date, grain: str = "day"
) -> DataFrame:
    """Two years of monthly housing figures beside development counts.

    ``grain="day"`` takes the counts of the month's first day only (the
    report as first written); ``grain="month"`` sums the whole month.
    """
    lo, hi = previous_years_window(as_of, 2)
    h = housing_rows.where(F.col("full_date").between(lo, hi))
    if grain == "day":
        c = daily_counts.select("date_id", "total_permits", "total_planning_permits")
        joined = h.join(c, "date_id", "left")
    elif grain == "month":
        c = daily_counts.groupBy(F.date_format("full_date", "yyyy-MM").alias("_ym")).agg(
            F.sum("total_permits").alias("total_permits"),
            F.sum("total_planning_permits").alias("total_planning_permits"),
        )
        joined = h.join(c, F.date_format(h["full_date"], "yyyy-MM") == c["_ym"], "left")
    else:
        raise ValueError("grain is 'day' or 'month'")
    return joined.select(
        F.date_format("full_date", "yyyy-MM").alias("year_month"),
        "median_sale_price", "num_homes_sold", "homes_for_sale",
        F.coalesce("total_permits", F.lit(0)).cast("bigint").alias("total_permits"),
        F.coalesce("total_planning_permits", F.lit(0)).cast("bigint").alias("total_planning_permits"),
    )


def workforce_vs_development(
    calendar: DataFrame, permit_days: DataFrame, attributes: DataFrame, planning_days: DataFrame,
    workforce_rows: DataFrame, as_of: dt.date, planning_filter=None,
) -> DataFrame:
    """Monthly commercial permits plus planning applications beside the workforce total.

    Per day, commercial permit bridge rows and planning bridge rows are
    stacked and summed (a day with neither is NULL, not 0). Days are joined
    to the workforce rows pinned to them, so the first day's count repeats
    once per workforce row of the month. ``planning_filter`` optionally
    restricts the planning rows counted.
    """
    lo, hi = previous_years_window(as_of, 2)
    commercial = attributes.where(F.col("plan_review_type") == "Commercial").select("permit_number")
    p = (
        permit_days.where(F.col("processed_date_id").isNotNull())
        .join(commercial, "permit_number", "left_semi")
        .groupBy(F.col("processed_date_id").alias("date_id"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    pb = planning_days.where(F.col("application_date_id").isNotNull())
    if planning_filter is not None:
        pb = pb.where(planning_filter)
    q = pb.groupBy(F.col("application_date_id").alias("date_id")).agg(F.count(F.lit(1)).alias("c"))
    daily = p.unionByName(q).groupBy("date_id").agg(F.sum("c").alias("c"))
    days = calendar.where(F.col("full_date").between(lo, hi)).select("date_id", "year_month")
    w = workforce_rows.select("date_id", "total_workforce")
    rows = days.join(w, "date_id", "left").join(daily, "date_id", "left")
    return rows.groupBy("year_month").agg(
        F.sum("c").cast("bigint").alias("total_commercial_apps"),
        F.sum("total_workforce").cast("bigint").alias("total_workforce"),
    )


def top_applicants(applicants: DataFrame, k: int = 10) -> DataFrame:
    """Applicants with the most planning applications, NULL counts last."""
    order = [
        F.col("curr_plan_permits").desc_nulls_last(),
        F.col("property_owner_name").asc_nulls_last(),
        F.col("applicant_address").asc_nulls_last(),
        F.col("parcel_number").asc_nulls_last(),
    ]
    top = applicants.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "property_owner_name", "applicant_address", "parcel_number", "curr_plan_permits",
    )


def permits_by_turnaround(bridge: DataFrame) -> DataFrame:
    """Permit bridge rows from fastest to slowest issue, unissued last."""
    return bridge.select(
        "permit_number", "processed_date", "issue_date", "permit_days_to_issue"
    ).orderBy(F.col("permit_days_to_issue").asc_nulls_last())


def resolved_permits(facts: DataFrame) -> DataFrame:
    """Permit facts whose applicant was found."""
    return facts.where(F.col("applicant_id").isNotNull()).select(
        "permit_number", "applicant_name", "plan_review_type", "permit_status"
    )


# ------------------------------------------------------------------- jobs

def _wh(spark, tables_dir, as_of=DEFAULT_AS_OF, load_ts=None) -> Warehouse:
    return Warehouse(spark, tables_dir, as_of=as_of, load_ts=load_ts)


def _replace(spark: SparkSession, tables_dir: str, warehouse_dir: str, *attributes: str, **params) -> list[DataFrame]:
    """Write tables of a lasting warehouse, and what they need, and make them the current ones in one switch."""
    wh = LastingWarehouse(spark, tables_dir, warehouse_dir, **params)
    tables = [getattr(wh, attribute) for attribute in attributes]
    wh.switch()
    return tables


def staging_dir(spark: SparkSession) -> str:
    """Where staging tables are if a job names no warehouse."""
    return f"{shared_root(spark)}/staging"


def stage_permit_feed(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the permit staging table of a warehouse and return it; a report beside it counts the dropped rows."""
    wh = LastingWarehouse(spark, tables_dir, warehouse_dir or staging_dir(spark), load_ts=load_ts)
    wh.save("permit_staging_report", permit_staging_report(wh.raw("permit_applications")))
    staged = wh.permit_staging
    wh.switch()
    return staged


def stage_planning_feed(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Replace the planning staging table of a warehouse and return it."""
    return _replace(spark, tables_dir, warehouse_dir or staging_dir(spark), "planning_staging", load_ts=load_ts)[0]


def stage_monthly_feeds(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replace both monthly staging tables of a warehouse together, and return them tagged by feed."""
    return stage_monthly(*_replace(spark, tables_dir, warehouse_dir or staging_dir(spark), "housing_staging", "workforce_staging"))


def build_location_dimension(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The location dimension. In a ``warehouse_dir`` it grows by the new locations, and known ones keep their ids."""
    if warehouse_dir:
        return _replace(spark, tables_dir, warehouse_dir, "locations")[0]
    return _wh(spark, tables_dir).write("locations", "location_dim")


def refresh_applicant_dimension(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """The applicant dimension. In a ``warehouse_dir`` it is refreshed, and known applicants keep their ids."""
    if warehouse_dir:
        return _replace(spark, tables_dir, warehouse_dir, "applicants", as_of=as_of)[0]
    return _wh(spark, tables_dir, as_of).write("applicants", "applicant_dim")


def refresh_contractor_dimension(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _wh(spark, tables_dir, as_of).write("contractors_unclassified", "contractor_dim")


def classify_contractor_types(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """The contractor dimension with trades. In a ``warehouse_dir`` it takes the place of the one there and keeps its ids."""
    if warehouse_dir:
        rows = _replace(spark, tables_dir, warehouse_dir, "contractors", as_of=as_of)[0]
    else:
        rows = _wh(spark, tables_dir, as_of).write("contractors", "contractor_dim")
    return rows.select("contractor_co", "contractor_address", "contractor_type", "curr_permits", "is_active")


def load_permit_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("permit_facts", "permit_fact")


def load_planning_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("planning_facts", "planning_fact")


def build_permit_date_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("permit_bridge", "permit_date_bridge")


def build_planning_date_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("planning_bridge", "planning_date_bridge")


def daily_development_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("daily_counts", "counts_by_date")


def location_development_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("location_counts", "counts_by_location")


def load_housing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("housing_facts", "housing_fact")


def load_workforce_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).write("workforce_facts", "workforce_fact")


def commercial_neighborhood_ranking(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = _wh(spark, tables_dir, as_of)
    return wh.finish("commercial_neighborhood_ranking", neighborhood_ranking(
        wh.permit_days, wh.report_attributes, COMMERCIAL, wh.as_of, "total_commercial_applications",
    ))


def residential_neighborhood_ranking(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = _wh(spark, tables_dir, as_of)
    return wh.finish("residential_neighborhood_ranking", neighborhood_ranking(
        wh.permit_days, wh.report_attributes, RESIDENTIAL, wh.as_of, "total_residential_applications",
    ))


def top_contractor_types_by_review(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = _wh(spark, tables_dir, as_of)
    return wh.finish("top_contractor_types",
                     top_contractor_types(wh.permit_days, wh.report_attributes, wh.as_of))


def housing_vs_development_monthly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = _wh(spark, tables_dir, as_of)
    return wh.finish("housing_vs_development",
                     housing_vs_development(wh.housing_rows, wh.report_daily_counts, wh.as_of, grain="day"))


def housing_vs_development_month_grain(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = _wh(spark, tables_dir, as_of)
    return wh.finish("housing_vs_development_month",
                     housing_vs_development(wh.housing_rows, wh.report_daily_counts, wh.as_of, grain="month"))


def workforce_vs_development_monthly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = _wh(spark, tables_dir, as_of)
    return wh.finish("workforce_vs_development", workforce_vs_development(
        wh.calendar, wh.permit_days, wh.report_attributes, wh.planning_days, wh.workforce_rows, wh.as_of,
    ))


def top_planning_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return wh.finish("top_applicants", top_applicants(wh.applicants))


def permits_by_turnaround_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    # Several files are read back in any order, so the written rows are sorted again.
    return wh.finish("permits_by_turnaround", permits_by_turnaround(wh.permit_bridge)).orderBy(
        F.col("permit_days_to_issue").asc_nulls_last())


def resolved_permit_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return wh.finish("resolved_permits", resolved_permits(wh.permit_facts))
