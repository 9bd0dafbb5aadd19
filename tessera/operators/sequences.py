"""Up/down label sequences of many series at once.

A series is one ``ticker``'s rows in ``trade_date`` order. All operators
take one long table of every series; windows are partitioned by ticker, so
series run in parallel, and pattern statistics are small per-ticker tables.

Pattern counts follow Python's ``str.count``: matches are taken left to
right without overlap, so ``-----`` holds ``--`` twice. Every position
starts exactly one pattern of each length; occurrences of a pattern that lie
less than its length apart form an island, islands are independent, and a
short fold inside each island picks the non-overlapping matches.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_iso_date

UP, DOWN = "+", "-"
TRAIN_BEFORE_YEAR = 2019


def all_patterns(lengths) -> list[str]:
    """Every string over '+' and '-' of the given lengths."""
    return ["".join(p) for m in lengths for p in product(UP + DOWN, repeat=m)]


def direction_label(ret: Column) -> Column:
    """'+' for a known, non-NaN return >= 0 (0 counts as up), else '-'."""
    return F.when(ret.isNotNull() & ~F.isnan(ret) & (ret >= 0), F.lit(UP)).otherwise(F.lit(DOWN))


def label_series(raw: DataFrame, train_before_year: int = TRAIN_BEFORE_YEAR) -> DataFrame:
    """One row per (ticker, trade_date) with its label and train/test split.

    Rows equal in (ticker, trade_date) are copies and count once.
    """
    rows = raw.dropDuplicates(["ticker", "trade_date"]).select(
        "ticker",
        parse_iso_date("trade_date").alias("trade_date"),
        "year",
        "daily_return",
    )
    return rows.select(
        "ticker", "trade_date", "year", "daily_return",
        direction_label(F.col("daily_return")).alias("direction"),
        F.when(F.col("year") < train_before_year, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def _by_ticker(order: str = "trade_date"):
    return Window.partitionBy("ticker").orderBy(order)


def with_positions(series: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based position of each row in its ticker's sequence."""
    return series.withColumn("pos", F.row_number().over(_by_ticker()))


def pattern_occurrences(seq: DataFrame, lengths) -> DataFrame:
    """(ticker, pattern, pos) for every pattern of the given lengths starting at pos."""
    w = Window.partitionBy("ticker").orderBy("pos")
    parts = []
    for m in sorted(set(lengths)):
        labels = [F.col("direction")] + [F.lead("direction", k).over(w) for k in range(1, m)]
        parts.append(seq.select("ticker", "pos", F.concat(*labels).alias("pattern")))
    occ = parts[0]
    for p in parts[1:]:
        occ = occ.unionByName(p)
    return occ.where(F.col("pattern").isNotNull())


def count_patterns(occurrences: DataFrame) -> DataFrame:
    """Non-overlapping and overlapping counts per (ticker, pattern) from occurrences."""
    m = F.length("pattern")
    w = Window.partitionBy("ticker", "pattern").orderBy("pos")
    gap = F.col("pos") - F.lag("pos").over(w)
    starts = occurrences.withColumn(
        "_new", F.when(gap.isNull() | (gap >= m), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = starts.groupBy("ticker", "pattern", "_island").agg(
        F.array_sort(F.collect_list("pos")).alias("_p"), F.count(F.lit(1)).alias("_all")
    )
    init = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("free"))
    taken = F.aggregate(
        "_p",
        init,
        lambda acc, x: F.when(
            x >= acc["free"],
            F.struct((acc["n"] + 1).alias("n"), (x + m).cast("bigint").alias("free")),
        ).otherwise(acc),
        lambda acc: acc["n"],
    )
    return islands.groupBy("ticker", "pattern").agg(
        F.sum(taken).cast("bigint").alias("non_overlapping"),
        F.sum("_all").cast("bigint").alias("overlapping"),
    )


def pattern_counts(series: DataFrame, lengths, split: str | None = None) -> DataFrame:
    """Pattern counts per ticker over its whole sequence or over one split's sequence."""
    rows = series if split is None else series.where(F.col("split") == split)
    return count_patterns(pattern_occurrences(with_positions(rows), lengths))


def pattern_count_table(series: DataFrame, lengths, split: str | None = None) -> DataFrame:
    """Counts of every pattern of the given lengths per ticker, zeros included.

    Tickers are those with rows in the chosen split; the pattern list is a
    literal array exploded per ticker.
    """
    rows = series if split is None else series.where(F.col("split") == split)
    tickers = rows.select("ticker").distinct()
    grid = tickers.select(
        "ticker", F.explode(F.array(*[F.lit(p) for p in all_patterns(lengths)])).alias("pattern")
    )
    counts = pattern_counts(series, lengths, split)
    return grid.join(counts, ["ticker", "pattern"], "left").select(
        "ticker", "pattern",
        F.coalesce("non_overlapping", F.lit(0)).cast("bigint").alias("non_overlapping"),
        F.coalesce("overlapping", F.lit(0)).cast("bigint").alias("overlapping"),
    )


def _probability(na: Column, nb: Column) -> Column:
    return F.when((na + nb) == 0, F.lit(0.0)).otherwise(na / (na + nb))


def pattern_probability(series: DataFrame, a: str = "--+", b: str = "---", split: str = "train") -> DataFrame:
    """count_a / (count_a + count_b) per ticker on its ``split`` label string (0.0 if neither)."""
    counts = pattern_counts(series, {len(a), len(b)}, split).where(F.col("pattern").isin(a, b))
    tickers = series.where(F.col("split") == split).select("ticker").distinct()
    per = counts.groupBy("ticker").agg(
        F.sum(F.when(F.col("pattern") == a, F.col("non_overlapping"))).alias("count_a"),
        F.sum(F.when(F.col("pattern") == b, F.col("non_overlapping"))).alias("count_b"),
    )
    out = tickers.join(per, "ticker", "left").select(
        "ticker",
        F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"),
    )
    return out.withColumn("probability", _probability(F.col("count_a"), F.col("count_b")))


def reversal_probabilities(series: DataFrame, ks=(1, 2, 3), split: str = "train") -> DataFrame:
    """P(up after k downs) and P(down after k ups) per ticker on its training string."""
    lengths = {k + 1 for k in ks}
    table = pattern_count_table(series, lengths, split)
    counts = table.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("pattern", "non_overlapping"))).alias("_m")
    )
    ks_col = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    rows = counts.select("ticker", "_m", ks_col)
    def n(p: Column) -> Column:
        return F.coalesce(F.element_at("_m", p), F.lit(0))
    downs = F.repeat(F.lit(DOWN), F.col("k"))
    ups = F.repeat(F.lit(UP), F.col("k"))
    return rows.select(
        "ticker", F.col("k").cast("int").alias("k"),
        _probability(n(F.concat(downs, F.lit(UP))), n(F.concat(downs, F.lit(DOWN)))).alias("p_up_after_downs"),
        _probability(n(F.concat(ups, F.lit(DOWN))), n(F.concat(ups, F.lit(UP)))).alias("p_down_after_ups"),
    )


def direction_prior(series: DataFrame, split: str = "train") -> DataFrame:
    """Share of up and down days per ticker in the split."""
    rows = series.where(F.col("split") == split)
    per = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("train_days"),
        F.count_if(F.col("direction") == UP).alias("_up"),
    )
    return per.select(
        "ticker", F.col("train_days").cast("bigint"),
        (F.col("_up") / F.col("train_days")).alias("up_share"),
        ((F.col("train_days") - F.col("_up")) / F.col("train_days")).alias("down_share"),
    )


WIDTHS = (2, 3, 4)


def predict_directions(series: DataFrame, widths=WIDTHS, fit_split: str | None = None,
                       shift: bool = True) -> DataFrame:
    """Per test row, predict its direction from the ``w`` labels before it.

    The prediction is '+' when the context followed by '+' occurs more often
    (non-overlapping) than followed by '-' in the fitted string: the whole
    sequence (``fit_split=None``) or one split. With ``shift`` the
    prediction for a row is stored on the next test row, so the first test
    row is NULL and the last prediction is dropped.
    """
    counts = pattern_counts(series, {w + 1 for w in widths}, fit_split)
    lookup = counts.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("pattern", "non_overlapping"))).alias("_m")
    )
    w = _by_ticker()
    cols = [F.col(c) for c in ("ticker", "trade_date", "daily_return", "direction", "split")]
    for width in widths:
        ctx = F.concat(*[F.lag("direction", k).over(w) for k in range(width, 0, -1)])
        cols.append(ctx.alias(f"_ctx{width}"))
    ctx_rows = series.select(*cols).where(F.col("split") == "test")
    joined = ctx_rows.join(lookup, "ticker", "left")
    def n(p: Column) -> Column:
        return F.coalesce(F.element_at("_m", p), F.lit(0))
    preds = []
    for width in widths:
        ctx = F.col(f"_ctx{width}")
        up, down = n(F.concat(ctx, F.lit(UP))), n(F.concat(ctx, F.lit(DOWN)))
        preds.append(F.when(ctx.isNull(), F.lit(None).cast("string"))
                     .when(up > down, F.lit(UP)).otherwise(F.lit(DOWN)).alias(f"w{width}"))
    out = joined.select("ticker", "trade_date", "daily_return", "direction", *preds)
    if shift:
        out = out.select(
            "ticker", "trade_date", "daily_return", "direction",
            *[F.lag(f"w{width}").over(w).alias(f"w{width}") for width in widths],
        )
    return out


def next_directions(series: DataFrame, widths=WIDTHS) -> DataFrame:
    """Per ticker, predict the day after its last one from the last ``w`` labels.

    ``p<w>`` is the chance that these labels are followed by '+' rather than
    '-' in the whole sequence, ``w<w>`` the direction; NULL with fewer labels.
    """
    newest = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    last = series.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= max(widths)).groupBy("ticker").agg(
        F.max("trade_date").alias("last_date"), F.array_sort(F.collect_list(F.struct("trade_date", "direction")))["direction"].alias("_last"))
    lookup = pattern_counts(series, {w + 1 for w in widths}).groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("pattern", "non_overlapping"))).alias("_m"))

    def chance(width: int) -> Column:
        context = F.right(F.concat_ws("", "_last"), F.lit(width))
        up, down = (F.coalesce(F.element_at("_m", F.concat(context, F.lit(x))), F.lit(0)) for x in (UP, DOWN))
        return F.when(F.size("_last") >= width, _probability(up, down)).alias(f"p{width}")

    def direction(width: int) -> Column:
        p = F.col(f"p{width}")
        return F.when(p > 0.5, F.lit(UP)).when(p.isNotNull(), F.lit(DOWN)).alias(f"w{width}")

    chances = last.join(lookup, "ticker", "left").select("ticker", "last_date", *map(chance, widths))
    return chances.select("*", *map(direction, widths))


def ensemble_vote(predictions: DataFrame, voters=("w2", "w3"), min_votes: int = 2) -> DataFrame:
    """'+' when at least ``min_votes`` voters say '+', else '-'; NULL on each first test row."""
    w = _by_ticker()
    votes = sum((F.when(F.col(v) == UP, 1).otherwise(0) for v in voters), F.lit(0))
    first = F.row_number().over(w) == 1
    return predictions.withColumn(
        "ensemble",
        F.when(first, F.lit(None).cast("string"))
        .when(votes >= min_votes, F.lit(UP)).otherwise(F.lit(DOWN)),
    )


PREDICTORS = ("w2", "w3", "w4", "ensemble")


def score_predictions(predictions: DataFrame, predictors=PREDICTORS) -> DataFrame:
    """Confusion counts and percentages per ticker and predictor (positive is '+').

    Accuracy divides by all test rows, unpredicted rows included; the other
    ratios are NULL when their denominator is 0.
    """
    long = predictions.select(
        "ticker", "direction",
        F.explode(F.array(*[
            F.struct(F.lit(p).alias("predictor"), F.col(p).alias("pred")) for p in predictors
        ])).alias("_p"),
    ).select("ticker", "direction", "_p.predictor", "_p.pred")
    d, p = F.col("direction"), F.col("pred")
    agg = long.groupBy("ticker", "predictor").agg(
        F.count_if((p == UP) & (d == UP)).alias("tp"),
        F.count_if((p == UP) & (d == DOWN)).alias("fp"),
        F.count_if((p == DOWN) & (d == DOWN)).alias("tn"),
        F.count_if((p == DOWN) & (d == UP)).alias("fn"),
        F.count(F.lit(1)).alias("_n"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))

    def pct(a: Column, b: Column) -> Column:
        return F.try_divide(a.cast("double"), b.cast("double")) * 100.0

    return agg.select(
        "ticker", "predictor",
        *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")],
        pct(tp + tn, F.col("_n")).alias("accuracy"),
        pct(tp, tp + fp).alias("precision_pos"),
        pct(tn, tn + fn).alias("precision_neg"),
        pct(tp, tp + fn).alias("tpr"),
        pct(tn, tn + fp).alias("tnr"),
    )


def equity_curve(rows: DataFrame, signal: Column | None, by=("ticker",), initial: float = 100.0) -> DataFrame:
    """Equity per row: ``initial`` on the first row, then compounded on signalled days.

    A row compounds by (1 + return) when its signal is '+' (every row when
    ``signal`` is None) and the return is known and not NaN.
    """
    w = Window.partitionBy(*by).orderBy("trade_date")
    r = F.col("daily_return")
    on = F.lit(True) if signal is None else (signal == UP)
    first = F.row_number().over(w) == 1
    factor = F.when(first, F.lit(1.0)).when(
        on & r.isNotNull() & ~F.isnan(r), F.lit(1.0) + r
    ).otherwise(F.lit(1.0))
    stepped = rows.withColumn("_f", factor)
    return stepped.withColumn(
        "equity",
        F.lit(initial) * F.product("_f").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    ).drop("_f")
