"""Classification and clustering on the executors.

Fitting runs as distributed aggregates (or MLlib); only model parameters
(means, variances, coefficients, centres) reach the driver, where they
become literal column expressions for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_digits, hash_int

# --------------------------------------------------------------- scaling


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population SD per column (SD 0 becomes 1)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], sd if sd else 1.0)
    return out


def scale(df: DataFrame, params: dict[str, tuple[float, float]], prefix: str = "z_",
          keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / SD for each fitted column, as ``<prefix><column>``."""
    return df.select(*keep, *[
        ((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{prefix}{c}") for c, (m, s) in params.items()
    ])


# -------------------------------------------------- exact hash selections


def smallest_by_hash(df: DataFrame, quotas: dict, seed: str, id_col: str,
                     group_col: str | None = None, bits: int = 16) -> DataFrame:
    """Flag ``_pick`` on the ``quotas[group]`` rows of each group with the smallest seeded hash.

    Hashes are cut into 2**bits buckets; counts per (group, bucket) locate
    the bucket holding each group's cut-off, rows below it are taken,
    rows above it are not, and only the cut-off buckets (about n / 2**bits
    rows each) are ranked exactly, by (hash, id).
    """
    u = hash_int(seed, F.col(id_col))
    g = F.col(group_col) if group_col else F.lit(0)
    rows = df.withColumn("_u", u).withColumn("_g", g).withColumn(
        "_bk", F.shiftright(F.col("_u"), 52 - bits)
    )
    counts = rows.groupBy("_g", "_bk").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_g").orderBy("_bk")
    cum = counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    quota_col = F.lit(0)
    for key, q in quotas.items():
        quota_col = F.when(F.col("_g") == F.lit(key if group_col else 0), F.lit(q)).otherwise(quota_col)
    cut = cum.withColumn("_q", quota_col).where(
        (F.col("_cum") - F.col("_c") < F.col("_q")) & (F.col("_cum") >= F.col("_q"))
    ).select("_g", "_bk", (F.col("_q") - (F.col("_cum") - F.col("_c"))).alias("_need")).collect()
    cut_bucket = {r["_g"]: (r["_bk"], r["_need"]) for r in cut}
    below = F.lit(False)
    at = F.lit(False)
    need = F.lit(0)
    for key, q in quotas.items():
        gk = key if group_col else 0
        if q <= 0:
            continue
        if gk in cut_bucket:
            b, nd = cut_bucket[gk]
            below = below | ((F.col("_g") == F.lit(gk)) & (F.col("_bk") < F.lit(b)))
            at = at | ((F.col("_g") == F.lit(gk)) & (F.col("_bk") == F.lit(b)))
            need = F.when((F.col("_g") == F.lit(gk)), F.lit(nd)).otherwise(need)
        else:
            below = below | (F.col("_g") == F.lit(gk))
    boundary_rank = F.row_number().over(Window.partitionBy("_g", "_bk").orderBy("_u", id_col))
    flagged = rows.withColumn("_at", at).withColumn("_below", below)
    exact = flagged.where(F.col("_at")).withColumn("_pick", boundary_rank <= need)
    rest = flagged.where(~F.col("_at")).withColumn("_pick", F.col("_below"))
    return exact.unionByName(rest).drop("_u", "_g", "_bk", "_at", "_below")


def stratified_split(df: DataFrame, label: str, id_col: str, test_fraction: float = 0.3,
                     seed: int = 92) -> DataFrame:
    """Exact-size stratified split: ``split`` is 'test' or 'train'.

    The test set has ceil(test_fraction * n) rows; each class gets the floor
    of its share and the remaining rows go one each to the classes with the
    largest remainders (ties: smaller class). Inside a class the test rows
    are those with the smallest seeded hash of their id.
    """
    per_class = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(per_class.values())
    num, den = _as_fraction(test_fraction)
    t = -((-n * num) // den)
    quotas = {c: (nc * t) // n if n else 0 for c, nc in per_class.items()}
    rema = sorted(per_class, key=lambda c: (-((per_class[c] * t) % n if n else 0), c))
    for c in rema[: t - sum(quotas.values())]:
        quotas[c] += 1
    picked = smallest_by_hash(df, quotas, str(seed), id_col, group_col=label)
    return picked.withColumn(
        "split", F.when(F.col("_pick"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_pick")


def _as_fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x)).limit_denominator(10**6)
    return f.numerator, f.denominator


# ------------------------------------------------------------ k neighbours


def knn_vote(neighbors: DataFrame, k: int, id_col: str = "id") -> DataFrame:
    """Majority label among the first ``k`` neighbours; a tied vote goes to the lower label."""
    votes = neighbors.where(F.col("rank") <= k).groupBy(id_col, "neighbor_label").agg(
        F.count(F.lit(1)).alias("_v")
    )
    best = votes.groupBy(id_col).agg(
        F.min(F.struct((-F.col("_v")).alias("_nv"), F.col("neighbor_label").alias("_l"))).alias("_b")
    )
    return best.select(id_col, F.col("_b")["_l"].alias("predicted"))


# ------------------------------------------------------- naive Bayes


def fit_gaussian_nb(train: DataFrame, features: Sequence[str], label: str,
                    var_smoothing: float = 1e-9) -> dict:
    """Class priors, means and population variances (+ smoothing) per class."""
    overall = train.agg(*[F.var_pop(c).alias(c) for c in features]).first()
    eps = var_smoothing * max(float(overall[c] or 0.0) for c in features)
    rows = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.var_pop(c).alias(f"v_{c}") for c in features],
    ).collect()
    n = sum(r["_n"] for r in rows)
    model = {}
    for r in rows:
        model[r[label]] = {
            "prior": r["_n"] / n,
            "mean": [r[f"m_{c}"] for c in features],
            "var": [r[f"v_{c}"] + eps for c in features],
        }
    return model


def gaussian_nb_scores(df: DataFrame, model: dict, features: Sequence[str]) -> dict:
    """Log joint likelihood column per class."""
    out = {}
    for cls, p in model.items():
        s = F.lit(math.log(p["prior"]))
        for c, m, v in zip(features, p["mean"], p["var"]):
            s = s - F.lit(0.5 * math.log(2 * math.pi * v)) - (F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m)) / F.lit(2 * v)
        out[cls] = s
    return out


# ------------------------------------------------------------- k-means


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)), F.lit(0.0))


def _assign(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (ties to the lower index)."""
    best = F.struct(_sq_dist(cols, centres[0]).alias("d"), F.lit(0).alias("i"))
    for j, c in enumerate(centres[1:], start=1):
        best = F.least(best, F.struct(_sq_dist(cols, c).alias("d"), F.lit(j).alias("i")))
    return best


def _partial_sums(cols: Sequence[str], starts: Sequence[Sequence[Sequence[float]]], with_cost: bool):
    """Per-partition function: rows and sums per nearest centre for every start; ties go to the lower centre.

    The nearest centre c of x has the least |c|^2 - 2cx, which one matrix product gives for all starts
    with equally many centres. The cost is summed from the distances themselves, if asked for.
    """
    import numpy as np
    import pyarrow as pa

    d = len(cols)
    by_size: dict[int, list[int]] = {}
    for r, s in enumerate(starts):
        by_size.setdefault(len(s), []).append(r)
    groups = []
    for k, members in by_size.items():
        c = np.array([starts[r] for r in members], dtype="float64").transpose(1, 0, 2)
        groups.append((members, c, np.concatenate([-2 * c, (c * c).sum(axis=2, keepdims=True)], axis=2).reshape(k * len(members), d + 1)))
    names = ["r", "j", "n", "cost", *[f"s{i}" for i in range(d)]]

    def step(batches):
        sums = [np.zeros((*c.shape[:2], d + 1)) for _, c, _ in groups]
        costs = [np.zeros(c.shape[1]) for _, c, _ in groups]
        for batch in batches:
            rows = np.stack([*[batch[c].to_numpy(zero_copy_only=False) for c in cols], np.ones(batch.num_rows)])
            for at in range(0, batch.num_rows, 512):
                x = np.ascontiguousarray(rows[:, at : at + 512])
                for (_, c, weights), total, cost in zip(groups, sums, costs):
                    score = (weights @ x).reshape(*c.shape[:2], -1)
                    hit = score == score.min(axis=0)
                    if np.count_nonzero(hit) > hit[0].size:
                        hit &= hit.cumsum(axis=0) == 1
                    total += hit.astype("float64") @ x.T
                    if with_cost:
                        j, start, row = np.nonzero(hit)
                        cost += np.bincount(start, ((x[:d, row].T - c[j, start]) ** 2).sum(axis=1), len(cost))
        for (members, c, _), total, cost in zip(groups, sums, costs):
            k = len(c)
            total = total.reshape(-1, d + 1)
            first = np.zeros((k, len(members)))
            first[0] = cost
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(members, k)), pa.array(np.repeat(np.arange(k), len(members))), pa.array(total[:, d]), pa.array(first.ravel()),
                 *[pa.array(total[:, i]) for i in range(d)]], names=names)

    return step, ", ".join(["r long", "j long", "n double", "cost double"] + [f"s{i} double" for i in range(d)])


def _lloyd_pass(df: DataFrame, cols: Sequence[str], centres, with_cost: bool = False) -> list[dict]:
    """Rows, cost and sums per start and centre. Each partition sends one small row for each, added up here."""
    step, schema = _partial_sums(cols, centres, with_cost)
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(step, schema).toArrow()
    sums = parts.group_by(["r", "j"], use_threads=False).aggregate([(c, "sum") for c in parts.column_names[2:]])
    return [{c.removesuffix("_sum"): v for c, v in row.items()} for row in sums.to_pylist()]


def lloyd(df: DataFrame, cols: Sequence[str], starts: list[list[list[float]]], max_iter: int = 300,
          tol: float = 1e-10) -> list[tuple[float, list[list[float]]]]:
    """Run Lloyd's iterations from several starts at once; (cost, centres) per start.

    Each iteration is one pass: every partition sums its rows per nearest
    centre for all starts (NumPy over Arrow batches), and the driver adds up
    starts x k rows of each partition; as many partitions as cores are best.
    An empty cluster keeps its centre; a start stops once no centre moves more
    than ``tol``.
    """
    cur = [list(map(list, s)) for s in starts]
    active = list(range(len(cur)))
    d = len(cols)
    for _ in range(max_iter):
        if not active:
            break
        rows = _lloyd_pass(df, cols, [cur[r] for r in active])
        still = []
        moved = {i: 0.0 for i in range(len(active))}
        for row in rows:
            i, j, n = row["r"], row["j"], row["n"]
            if n and j < len(cur[active[i]]):
                new = [row[f"s{t}"] / n for t in range(d)]
                r = active[i]
                moved[i] = max(moved[i], max(abs(a - b) for a, b in zip(new, cur[r][j])))
                cur[r][j] = new
        for i, r in enumerate(active):
            if moved[i] > tol:
                still.append(r)
        active = still
    rows = _lloyd_pass(df, cols, cur, with_cost=True)
    costs = [0.0] * len(cur)
    for row in rows:
        costs[row["r"]] += row["cost"]
    return [(costs[r], cur[r]) for r in range(len(cur))]


def random_starts(df: DataFrame, cols: Sequence[str], id_col: str, ks: Sequence[int], restarts: int,
                  seed: str) -> dict[int, list[list[list[float]]]]:
    """For each k and restart the k rows with the smallest seeded hashes, in one job.

    Only rows whose hash is below a limit that leaves some dozens for each start
    are sorted; should one get too few, all rows are.
    """
    n = df.count()
    few = min(1.0, (64 + 4 * max(ks)) / max(n, 1))
    names = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(r).alias("r")) for k in ks for r in range(restarts)])
    u = hash_digits(F.concat_ws(":", F.lit(seed), "_start.k", "_start.r"), F.col(id_col))
    rows = df.select(*cols, id_col, F.explode(names).alias("_start")).withColumn("_u", u)
    place = F.row_number().over(Window.partitionBy("_start").orderBy("_u", id_col))
    for share in (few, 1.0):
        starts: dict[int, list[list[list[float]]]] = {k: [[] for _ in range(restarts)] for k in ks}
        near = rows.where(F.col("_u").isNull() | (F.col("_u") <= f"{int(share * (2**52 - 1)):013x}")).withColumn("_rn", place)
        for x in sorted(near.where(F.col("_rn") <= F.col("_start.k")).collect(), key=lambda x: x["_rn"]):
            starts[x["_start"]["k"]][x["_start"]["r"]].append([float(x[c]) for c in cols])
        if all(len(s) == min(k, n) for k, found in starts.items() for s in found):
            break
    return starts


def farthest_point(df: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> list[float]:
    """The row farthest from its nearest centre."""
    d = _assign(cols, centres)["d"]
    row = df.agg(F.max_by(F.struct(*[F.col(c) for c in cols]), d).alias("p")).first()["p"]
    return [float(row[c]) for c in cols]


def kmeans_best(df: DataFrame, cols: Sequence[str], id_col: str, k: int, restarts: int = 10,
                seed: str = "92", warm: list[list[float]] | None = None,
                max_iter: int = 300, tol: float = 1e-10) -> tuple[float, list[list[float]]]:
    """Lowest-cost k-means over seeded random starts (plus an optional warm start)."""
    starts = random_starts(df, cols, id_col, [k], restarts, seed)[k]
    if warm is not None and len(warm) == k - 1:
        starts.append(warm + [farthest_point(df, cols, warm)])
    results = lloyd(df, cols, starts, max_iter=max_iter, tol=tol)
    return min(results, key=lambda t: t[0])


def kmeans_curve(df: DataFrame, cols: Sequence[str], id_col: str, ks: Sequence[int], restarts: int = 10,
                 seed: str = "92", max_iter: int = 300, tol: float = 1e-4) -> dict[int, float]:
    """Lowest within-cluster sum of squares for each k, all random starts run together.

    Every k's starts share the same passes over the data. A k whose best
    cost is not below the previous k's also runs from the previous best
    centres plus the farthest row, which cannot cost more.
    """
    starts, owner = [], []
    for k, found in random_starts(df, cols, id_col, ks, restarts, seed).items():
        starts += found
        owner += [k] * len(found)
    results = lloyd(df, cols, starts, max_iter=max_iter, tol=tol)
    best: dict[int, tuple[float, list[list[float]]]] = {}
    for k, res in zip(owner, results):
        if k not in best or res[0] < best[k][0]:
            best[k] = res
    ordered = sorted(ks)
    for prev, k in zip(ordered, ordered[1:]):
        if best[k][0] > best[prev][0]:
            warm = best[prev][1] + [farthest_point(df, cols, best[prev][1])]
            res = lloyd(df, cols, [warm], max_iter=max_iter, tol=tol)[0]
            if res[0] < best[k][0]:
                best[k] = res
    return {k: v[0] for k, v in best.items()}


def assign_clusters(df: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> Column:
    return _assign(cols, centres)["i"]
