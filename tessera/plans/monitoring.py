"""Feed monitoring and operational summaries over the permit warehouse:
turnaround statistics, approximate dashboard figures, owner-name matching,
duplicate exports, cost by neighborhood and month, and a quarantine of rows
that break the feeds' format rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import ISO_DATE_SHAPE, US_DATE_SHAPE, is_blank, parse_iso_date, parse_us_date
from tessera.plans.warehouse import Warehouse, current_export_rows, first_per_key, normalized_name
from tessera.session import new_run_dir, write_and_reload
from tessera.sources.feeds import read_feed


def _days_per_permit(wh: Warehouse) -> DataFrame:
    """One days-to-issue value per permit number with the fact's attributes."""
    days = wh.permit_days.groupBy("permit_number").agg(F.min("permit_days_to_issue").alias("days"))
    return wh.report_attributes.select("permit_number", "app_type", "plan_review_type", "neighborhood").join(
        days, "permit_number", "left"
    )


def permit_turnaround_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permits, issued permits, mean, median and 90th percentile of days to issue per type."""
    from tessera.operators.quantiles import exact_quantiles

    wh = Warehouse(spark, tables_dir)
    per = wh.keep("turnaround_days", _days_per_permit(wh))
    d = F.col("days")
    keys = ["app_type", "plan_review_type"]
    base = per.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("permits"),
        F.count(d).cast("bigint").alias("issued"),
        F.avg(d).alias("mean_days"),
    )
    q = exact_quantiles(per, keys, "days", [0.5, 0.9]).groupBy(*keys).agg(
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median_days"),
        F.max(F.when(F.col("p") == 0.9, F.col("quantile"))).alias("p90_days"),
    )
    joined = base.join(q, [base[k].eqNullSafe(q[k]) for k in keys], "left").select(
        *[base[k] for k in keys], "permits", "issued", "mean_days", "median_days", "p90_days"
    )
    return wh.finish("turnaround_by_type", joined)


def approx_turnaround_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to issue per neighborhood (rank error <= n/accuracy)."""
    wh = Warehouse(spark, tables_dir)
    per = _days_per_permit(wh).where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return wh.finish("approx_turnaround", per.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("issued"), q.alias("_q")
    ).select(
        "neighborhood", "issued",
        F.col("_q")[0].cast("int").alias("approx_median"),
        F.col("_q")[1].cast("int").alias("approx_p90"),
    ))


def approx_distinct_owners_by_neighborhood(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Staged rows and a HyperLogLog++ estimate of distinct owners per neighborhood."""
    wh = Warehouse(spark, tables_dir)
    owner = normalized_name(F.col("property_owner_name"))
    return wh.finish("approx_owners", wh.permit_staging.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(owner, rsd).cast("bigint").alias("approx_owners"),
    ))


def owner_name_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many planning applications' applicants match a permit owner, exactly and normalized."""
    wh = Warehouse(spark, tables_dir)
    sp, sl = wh.permit_staging, wh.planning_staging
    from tessera.plans.warehouse import PLANNING_STAGE_COLUMNS

    apps = first_per_key(sl, ["application_number"], PLANNING_STAGE_COLUMNS[1:]).select(
        "application_number", "applicant"
    )
    owners = sp.where(F.col("property_owner_name").isNotNull())
    exact = owners.select(F.col("property_owner_name").alias("applicant")).distinct()
    norm = owners.select(normalized_name(F.col("property_owner_name")).alias("_norm")).distinct()
    flagged = (
        apps.join(exact.withColumn("_e", F.lit(1)), "applicant", "left")
        .join(norm.withColumn("_n", F.lit(1)), normalized_name(F.col("applicant")) == F.col("_norm"), "left")
    )
    return wh.finish("owner_match_rate", flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.count_if(F.col("applicant").isNotNull() & F.col("_e").isNotNull()).cast("bigint").alias("exact_matches"),
        F.count_if(F.col("applicant").isNotNull() & F.col("_n").isNotNull()).cast("bigint").alias("normalized_matches"),
    ))


def duplicate_permit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permits with several rows in their latest export: rows, distinct rows, distinct contractors."""
    raw = read_feed(spark, tables_dir, "permit_applications")
    cur = current_export_rows(raw, "permit_number")
    cols = [c for c in raw.columns]
    per_row = cur.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.groupBy("permit_number").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("contractor_name").cast("bigint").alias("distinct_contractors"),
    ).where(F.col("rows") > 1)


def monthly_permit_cost_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts, costed facts and total estimated cost per neighborhood and processing month."""
    wh = Warehouse(spark, tables_dir)
    months = wh.permit_days.groupBy("permit_number").agg(
        F.date_format(F.min("processed_date"), "yyyy-MM").alias("year_month")
    )
    facts = wh.report_attributes.select("permit_number", "neighborhood", "est_cost").join(months, "permit_number")
    c = F.col("est_cost")
    return wh.finish("monthly_cost", facts.groupBy("neighborhood", "year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("permits"),
        F.count(c).cast("bigint").alias("costed"),
        F.sum(c).alias("total_cost"),
    ))


QUARANTINE_COLUMNS = ["feed", "record_number", "exported_at", "reason"]


def _first_reason(rules: list[tuple[str, F.Column]]) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        expr = F.when(broken, F.lit(name)).otherwise(expr)
    return expr


def permit_rules() -> list[tuple[str, F.Column]]:
    """Permit format rules in check order: (reason, broken condition)."""
    issue = F.col("issue_permit_date")
    return [
        ("bad_processed_date", parse_us_date("processed_date").isNull()),
        ("bad_issue_date", ~is_blank(issue) & parse_us_date(issue).isNull()),
        ("negative_cost", F.coalesce(F.col("estimated_cost") < 0, F.lit(False))),
    ]


def planning_rules() -> list[tuple[str, F.Column]]:
    """Planning format rules in check order."""
    def bad_optional(c: str) -> F.Column:
        return ~is_blank(F.col(c)) & parse_iso_date(c).isNull()

    return [
        ("bad_application_date", parse_iso_date("application_date").isNull()),
        ("bad_approval_date", bad_optional("approval_date")),
        ("bad_last_action_date", bad_optional("last_action_date")),
    ]


def quarantine(raw_permits: DataFrame, raw_planning: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split both feeds into (quarantined rows with a reason, clean permits, clean planning)."""
    p = raw_permits.withColumn("_reason", _first_reason(permit_rules()))
    l_ = raw_planning.withColumn("_reason", _first_reason(planning_rules()))
    bad = p.where(F.col("_reason").isNotNull()).select(
        F.lit("permit").alias("feed"), F.col("permit_number").alias("record_number"), "exported_at",
        F.col("_reason").alias("reason"),
    ).unionByName(l_.where(F.col("_reason").isNotNull()).select(
        F.lit("planning").alias("feed"), F.col("application_number").alias("record_number"), "exported_at",
        F.col("_reason").alias("reason"),
    ))
    clean_p = p.where(F.col("_reason").isNull()).drop("_reason")
    clean_l = l_.where(F.col("_reason").isNull()).drop("_reason")
    return bad, clean_p, clean_l


def permit_feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows of both feeds that break a format rule; write them and the clean rows."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    bad, clean_p, clean_l = quarantine(
        read_feed(spark, tables_dir, "permit_applications"), read_feed(spark, tables_dir, "planning_applications")
    )
    clean_p.write.parquet(f"{out_dir}/clean_permit_applications")
    clean_l.write.parquet(f"{out_dir}/clean_planning_applications")
    return write_and_reload(bad, f"{out_dir}/quarantine")


def planning_approval_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from application to approval per planning application type.

    One value per staged application number (its row as chosen for the
    planning fact); the type is the number's letter prefix. Counts all
    applications and approved ones; mean, median and 90th percentile over
    approved ones (exact, interpolated at (n-1)p).
    """
    from tessera.operators.quantiles import exact_quantiles
    from tessera.plans.warehouse import PLANNING_STAGE_COLUMNS

    wh = Warehouse(spark, tables_dir)
    first = first_per_key(wh.planning_staging, ["application_number"], PLANNING_STAGE_COLUMNS[1:])
    per = first.select(
        F.regexp_extract("application_number", r"^([A-Za-z]+)", 1).alias("application_type"),
        F.datediff("approval_date", "application_date").alias("days"),
    )
    per = wh.keep("approval_days", per)
    d = F.col("days")
    base = per.groupBy("application_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.count(d).cast("bigint").alias("approved"),
        F.avg(d).alias("mean_days"),
    )
    q = exact_quantiles(per, ["application_type"], "days", [0.5, 0.9]).groupBy("application_type").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median_days"),
        F.max(F.when(F.col("p") == 0.9, F.col("quantile"))).alias("p90_days"),
    )
    return wh.finish("approval_turnaround", base.join(q, "application_type", "left").select(
        "application_type", "applications", "approved", "mean_days", "median_days", "p90_days"
    ))
