"""Film and game adaptation study: publishers, release months, release-date
cohorts, critics' scores and sampling demonstrations, over the three game
tables (films based on games, best-selling games, announced adaptations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import MONTH_NAMES, parse_iso_date, parse_us_date
from tessera.operators import sampling, stats
from tessera.operators.keys import running_total
from tessera.session import new_run_dir, write_and_reload
from tessera.sources.feeds import read_feed

SEED = 92
FILM_KEY = ["title", "rel_date", "rel_month", "wwbo", "rotten_tomatoes", "metacritic",
            "distributor", "game_pub"]


def _films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "game_films")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampling population: films with a critics' score."""
    return _films(spark, tables_dir).where(F.col("rotten_tomatoes").isNotNull())


def film_score_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample SD of each score and of box office, half-even to cents.

    A measure that no film has keeps its row, with 0 films.
    """
    films = _films(spark, tables_dir)
    long = stats.to_long(films, ["rotten_tomatoes", "metacritic", "wwbo"])
    agg = long.groupBy(F.col("column").alias("measure")).agg(
        F.count("value").cast("bigint").alias("films"),
        F.avg("value").alias("_mean"),
        F.stddev_samp("value").alias("_std"),
    )
    text = F.when(F.col("_mean").isNotNull(), F.format_string("%.2f", F.bround("_mean", 2)))
    return agg.select(
        "measure", "films",
        F.bround("_mean", 2).alias("mean"),
        F.bround("_std", 2).alias("std"),
        F.when(F.col("measure") == "wwbo", F.concat(F.lit("$"), text)).otherwise(text).alias("mean_text"),
    )


def film_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per ten-point band of the critics' score, empty bands kept."""
    return stats.fixed_histogram(_films(spark, tables_dir), "rotten_tomatoes", 0.0, 100.0, 10)


def film_score_density_histogram(spark: SparkSession, tables_dir: str, hint: int = 6) -> DataFrame:
    """Density histogram of critics' scores with round-number edges."""
    return stats.density_histogram(_films(spark, tables_dir), "rotten_tomatoes", hint)


# Cohort cuts as sorted positions out of 42 films: 1-10, 11-28, 29-42.
COHORT_CUTS = (10, 28)
COHORT_BASE = 42


def cohort_ranges(films: DataFrame, cuts=COHORT_CUTS, base: int = COHORT_BASE) -> list[tuple]:
    """(cohort, first_date, last_date) of each cohort of sorted release dates.

    Dates are counted per distinct day and the dates at the cut positions
    found from the running count.
    """
    dates = films.select(parse_iso_date("rel_date").alias("d")).where(F.col("d").isNotNull())
    n = dates.count()
    if n == 0:
        return []
    ends = [int(round(c * n / base)) for c in cuts] + [n]
    starts = [1] + [e + 1 for e in ends[:-1]]
    positions = sorted(set(p for p in starts + ends if 1 <= p <= n))
    per_day = dates.groupBy("d").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(per_day, ["d"], "_c", "_cum", range_key=F.unix_date("d"))
    pos_arr = F.array(*[F.lit(p) for p in positions])
    hits = cum.select(
        "d", F.explode(F.filter(pos_arr, lambda p: (p > F.col("_cum") - F.col("_c")) & (p <= F.col("_cum")))).alias("p")
    ).collect()
    at = {r["p"]: r["d"] for r in hits}
    return [(i + 1, at[s], at[e]) for i, (s, e) in enumerate(zip(starts, ends)) if s <= e]


def _with_cohorts(films: DataFrame, ranges: list[tuple]) -> DataFrame:
    d = parse_iso_date("rel_date")
    cohort_arr = F.array(*[
        F.struct(F.lit(c).alias("c"), F.lit(a).alias("a"), F.lit(b).alias("b")) for c, a, b in ranges
    ]).cast("array<struct<c:int,a:date,b:date>>")
    dated = films.withColumn("_d", d)
    inside = F.filter(cohort_arr, lambda r: (F.col("_d") >= r["a"]) & (F.col("_d") <= r["b"]))
    return dated.withColumn("_c", F.explode(inside)).withColumn("cohort", F.col("_c")["c"]).drop("_c")


def release_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films, date span and box-office mean and SD of each release cohort."""
    films = _films(spark, tables_dir)
    ranges = cohort_ranges(films)
    rows = _with_cohorts(films, ranges)
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.bround(F.avg("wwbo"), 2).alias("mean_wwbo"),
        F.bround(F.stddev_samp("wwbo"), 2).alias("std_wwbo"),
    ).select(F.col("cohort").cast("int"), "films", "first_date", "last_date", "mean_wwbo", "std_wwbo")


def cohort_revenue_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of box office per release cohort."""
    films = _films(spark, tables_dir)
    rows = _with_cohorts(films, cohort_ranges(films))
    out = stats.box_stats(rows, "wwbo", "cohort")
    return out.select(F.col("cohort").cast("int"), *[c for c in out.columns if c != "cohort"])


def publisher_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per game publisher among film adaptations and best-selling games."""
    films = _films(spark, tables_dir).select("game_pub", F.lit(1).alias("_f"), F.lit(0).alias("_g"))
    games = read_feed(spark, tables_dir, "best_selling_games").select(
        "game_pub", F.lit(0).alias("_f"), F.lit(1).alias("_g")
    )
    return films.unionByName(games).where(F.col("game_pub").isNotNull()).groupBy("game_pub").agg(
        F.sum("_f").cast("bigint").alias("films"), F.sum("_g").cast("bigint").alias("games")
    )


def distributor_format_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced adaptations per distributor and format."""
    return read_feed(spark, tables_dir, "game_adaptations").groupBy("distributor", "format").agg(
        F.count(F.lit(1)).cast("bigint").alias("projects")
    )


def release_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and best-selling games per release month, all twelve months per source."""
    films = _films(spark, tables_dir).select(F.lit("films").alias("source"), "rel_month")
    games = read_feed(spark, tables_dir, "best_selling_games").select(
        F.lit("games").alias("source"), "rel_month"
    )
    counts = films.unionByName(games).groupBy("source", F.col("rel_month").alias("month_name")).agg(
        F.count(F.lit(1)).alias("titles")
    )
    grid = spark.createDataFrame(
        [(s, i + 1, m) for s in ("films", "games") for i, m in enumerate(MONTH_NAMES)],
        "source string, month_number int, month_name string",
    )
    return grid.join(counts, ["source", "month_name"], "left").select(
        "source", "month_number", "month_name",
        F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
    )


def game_sales_by_adaptation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per title and adaptation status, titles numbered by ascending total."""
    from tessera.operators.keys import rank_ascending

    games = read_feed(spark, tables_dir, "best_selling_games")
    per = games.groupBy("title", "movie").agg(F.sum("sales").cast("bigint").alias("sales"))
    totals = per.groupBy("title").agg(F.sum("sales").cast("bigint").alias("title_total"))
    ranked = rank_ascending(totals, "title_total", "title_order")
    return per.join(ranked, "title").select("title", "movie", "sales", "title_total", "title_order")


def revenue_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release date and score against box office, marker size 3e-7 x revenue."""
    films = _films(spark, tables_dir).where(F.col("wwbo").isNotNull())
    return films.select(
        "title", parse_iso_date("rel_date").alias("rel_date"), "wwbo", "rotten_tomatoes",
        "distributor", (F.col("wwbo") * F.lit(3e-7)).alias("marker_size"),
    )


def sample_without_replacement(spark: SparkSession, tables_dir: str, n: int = 12, seed: int = SEED) -> DataFrame:
    """Exactly n scored films, drawn without replacement from the seed."""
    return sampling.sample_without_replacement(_scored(spark, tables_dir), n, seed, FILM_KEY).select(
        "title", "rel_date", "rotten_tomatoes"
    )


def replicate_sample_means(spark: SparkSession, tables_dir: str, sizes=(4, 8, 12), replicates: int = 20,
                           seed: int = SEED) -> DataFrame:
    """Mean critics' score of 20 independent samples for each sample size."""
    rows = sampling.replicate_samples(_scored(spark, tables_dir), sizes, replicates, seed, FILM_KEY)
    return rows.groupBy("sample_size", "replicate").agg(F.avg("rotten_tomatoes").alias("sample_mean")).select(
        F.col("sample_size").cast("int"), F.col("replicate").cast("int"), "sample_mean"
    )


def sampling_distribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and SD of the replicate means beside the population mean and SD."""
    means = replicate_sample_means(spark, tables_dir)
    per = means.groupBy("sample_size").agg(
        F.avg("sample_mean").alias("m"), F.stddev_samp("sample_mean").alias("s")
    )
    pop = _scored(spark, tables_dir).agg(
        F.avg("rotten_tomatoes"), F.stddev_samp("rotten_tomatoes")
    ).first()
    return per.withColumns({name: F.lit(value).cast("double") for name, value in zip(("pm", "ps"), pop)}).select(
        "sample_size",
        F.bround("m", 2).alias("mean_of_means"), F.bround("s", 2).alias("sd_of_means"),
        F.bround("pm", 2).alias("population_mean"), F.bround("ps", 2).alias("population_sd"),
    )


def _score_share(rows: DataFrame, weight: str) -> DataFrame:
    """Percentage of the weighted draws carrying each row's score."""
    from pyspark.sql import Window

    total = F.sum(weight).over(Window.partitionBy())
    per_score = F.sum(weight).over(Window.partitionBy("rotten_tomatoes"))
    return rows.withColumn("score_share", per_score * 100.0 / total)


def sample_with_replacement(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """Exactly n uniform draws with replacement, as rows with multiplicities and score shares."""
    drawn = sampling.sample_with_replacement(_scored(spark, tables_dir), n, seed, FILM_KEY)
    # At most n rows remain, so the share windows see n rows.
    return _score_share(drawn, "multiplicity").select(
        "title", "rel_date", "rotten_tomatoes", "multiplicity", "score_share"
    )


def inclusion_probabilities(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Inclusion probabilities proportional to critics' score, capped at 1."""
    return sampling.inclusion_probabilities(_scored(spark, tables_dir), "rotten_tomatoes", n).select(
        "title", "rel_date", "rotten_tomatoes", "pik"
    )


def systematic_pps_sample(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """Systematic sample with probabilities proportional to score, in (rel_date, title) order."""
    pik = sampling.inclusion_probabilities(_scored(spark, tables_dir), "rotten_tomatoes", n)
    order = ["rel_date", "title", "rel_month", "wwbo", "rotten_tomatoes", "metacritic", "distributor", "game_pub"]
    taken = sampling.systematic_sample(
        pik, "pik", order, seed, range_key=F.unix_date(parse_iso_date("rel_date"))
    ).withColumn("_one", F.lit(1))
    # A sample of n rows: the share windows see n rows.
    return _score_share(taken, "_one").select("title", "rel_date", "rotten_tomatoes", "pik", "score_share")


def film_analysis_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every film and game analysis, write each table, and return their row counts."""
    out_dir = out_dir or new_run_dir(spark, "film-report")
    jobs = {
        "publisher_title_counts": publisher_title_counts,
        "distributor_format_crosstab": distributor_format_crosstab,
        "release_month_counts": release_month_counts,
        "game_sales_by_adaptation_status": game_sales_by_adaptation_status,
        "revenue_scatter_points": revenue_scatter_points,
        "release_cohort_revenue": release_cohort_revenue,
        "cohort_revenue_box_stats": cohort_revenue_box_stats,
        "film_score_moments": film_score_moments,
        "film_score_histogram": film_score_histogram,
        "film_score_density_histogram": film_score_density_histogram,
        "sample_without_replacement": sample_without_replacement,
        "replicate_sample_means": replicate_sample_means,
        "sampling_distribution_summary": sampling_distribution_summary,
        "sample_with_replacement": sample_with_replacement,
        "inclusion_probabilities": inclusion_probabilities,
        "systematic_pps_sample": systematic_pps_sample,
    }
    rows = []
    for name, job in jobs.items():
        written = write_and_reload(job(spark, tables_dir), f"{out_dir}/{name}")
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "analysis string, rows bigint")


def film_game_sales_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office of every film beside the games of the same title: how many, their sales and first release.

    Titles are compared without regard to case, edge spaces and the kind of space.
    """
    name = F.upper(F.trim(F.translate("title", "\u00a0", " "))).alias("_name")
    games = read_feed(spark, tables_dir, "best_selling_games").groupBy(name).agg(
        F.count(F.lit(1)).alias("games"), F.sum("sales").alias("game_sales"), F.min(parse_us_date("rel_date")).alias("first_game_release"))
    films = _films(spark, tables_dir).select("title", parse_iso_date("rel_date").alias("rel_date"), "wwbo", name)
    return films.join(games, "_name", "left").select(
        "title", "rel_date", "wwbo", F.coalesce("games", F.lit(0)).alias("games"), "game_sales", "first_game_release")


def adaptation_rate_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of games filmed, rumored or announced for adaptation in each tenth of titles by sales, best sellers first.

    Titles are compared as in ``film_game_sales_match``; those with equal sales
    share a band. Titles are summed by their sales before they are ranked.
    """
    name = F.upper(F.trim(F.translate("title", "\u00a0", " "))).alias("_name")
    announced = read_feed(spark, tables_dir, "game_adaptations").select(name).distinct().withColumn("announced", F.lit(1))
    titles = read_feed(spark, tables_dir, "best_selling_games").groupBy(name).agg(
        F.sum("sales").alias("sales"), F.max(F.col("movie") == "Yes").alias("_filmed"), F.max(F.col("movie") == "Rumored").alias("_rumored"))
    levels = write_and_reload(titles.join(announced, "_name", "left").groupBy("sales").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if("_filmed").alias("filmed"),
        F.count_if(F.col("_rumored") & ~F.col("_filmed")).alias("rumored"), F.count("announced").alias("announced"),
    ), new_run_dir(spark, "title-sales"))
    falling = -F.col("sales")
    ranked = running_total(levels, [falling], "titles", "_better", range_key=falling, inclusive=False)
    all_titles = levels.agg(F.sum("titles")).first()[0]
    band = (1 + F.floor(10 * F.col("_better") / F.lit(all_titles))).cast("int").alias("band")
    counts = ["filmed", "rumored", "announced"]
    return ranked.groupBy(band).agg(
        F.sum("titles").alias("titles"), F.min("sales").alias("least_sales"), F.max("sales").alias("most_sales"), *(F.sum(c).alias(c) for c in counts)
    ).withColumns({"filmed_share": F.col("filmed") / F.col("titles"), "announced_share": F.col("announced") / F.col("titles")})


def score_revenue_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and rank correlation of critics' scores with box office, for all films (cohort 0) and each release cohort.

    Only films with both figures count. Null where a figure never differs.
    """
    films = _films(spark, tables_dir)
    ranges = cohort_ranges(films)
    scores = ["rotten_tomatoes", "metacritic"]
    rows = films.withColumn("cohort", F.lit(0)).unionByName(_with_cohorts(films, ranges).drop("_d"))
    pairs = write_and_reload(rows.select(
        "cohort", "wwbo", F.explode(F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).alias("points")) for i, c in enumerate(scores)))).alias("_s")
    ).select("cohort", "_s.*", "wwbo").where(
        "points IS NOT NULL AND wwbo IS NOT NULL AND NOT isnan(points) AND NOT isnan(wwbo)"), new_run_dir(spark, "film-scores"))
    # All groups are ranked in one order, one after the other: a correlation does not mind where ranks begin.
    group = F.col("cohort") * len(scores) + F.col("at")
    for value in ("points", "wwbo"):
        counts = pairs.groupBy("cohort", "at", value).agg(F.count(F.lit(1)).alias("_n"))
        place = group * 2000 + F.signum(value) * F.log1p(F.abs(value))
        before = running_total(counts, [group, value], "_n", "_before", range_key=place, inclusive=False)
        pairs = pairs.join(before.select("cohort", "at", value, (F.col("_before") + (F.col("_n") + 1) / 2).alias(f"_{value}")), ["cohort", "at", value])
    differ = (F.min("points") < F.max("points")) & (F.min("wwbo") < F.max("wwbo"))
    found = pairs.groupBy("cohort", "at").agg(
        F.count(F.lit(1)).alias("films"), F.when(differ, F.corr("points", "wwbo")).alias("pearson"), F.when(differ, F.corr("_points", "_wwbo")).alias("spearman"))
    groups = spark.createDataFrame([(s, c, i) for i, s in enumerate(scores) for c in [0, *(r[0] for r in ranges)]], "score string, cohort int, at int")
    return groups.join(found, ["cohort", "at"], "left").select("score", "cohort", F.coalesce("films", F.lit(0)).alias("films"), "pearson", "spearman")
