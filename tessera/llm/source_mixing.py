"""Mix the documents of several sources to target shares by weighted fair queueing.

Every source is a queue of its documents in a seeded random order. A copy of
a document finishes at the virtual time *words its source has sent so far /
target of the source*, so all sources reach their target at time 1. Taking
copies in order of finish time until the total budget is spent gives each
source its share.

Cumulative sums run over pieces of a queue: one window per piece, plus the
totals of the pieces before it. A source with most of the rows is therefore
many tasks' work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, write_and_reload

ROWS_PER_PIECE = 5_000


def word_count(text: Column) -> Column:
    """Words of a text, cut at spaces and ASCII controls; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source with its ``source_size``. Sources in
    code-point order, null last, weigh ``weights`` over and over. They split
    ``share`` times all words by weight; a target stops at ``max_repeats``
    times its source, and what is left over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped_first = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    after = capped_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        # If every source before this one is full, the others reach this level.
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def turn_of(doc_id: Column, seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 33)


def mix_sources(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id`` and ``source``, and the word count ``size``.
    Returns a row for each row of ``docs``: ``row`` (all its columns),
    ``source_size``, ``target`` (of its source), ``copies`` (0 to
    ``max_repeats``), ``finish`` (virtual time of its first copy) and ``turn``
    (its place in the random order, from 0 to 2**31).

    Null sources form a source of their own. Rows without words cost nothing
    and are taken like their neighbours in the queue; a source without any
    words is taken once. Repeated rows queue as documents of their own. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    queued = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"], docs["size"],
        turn_of(docs["doc_id"], seed).alias("turn"),
    )
    sizes = write_and_reload(
        queued.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), new_run_dir(spark, "source-sizes"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, max_repeats)
    totals = sizes.agg(F.sum("n"), F.sum("source_size")).first()
    pieces = (totals[0] or 0) // ROWS_PER_PIECE + 1
    budget = min(share, max_repeats) * (totals[1] or 0)

    queued = queued.withColumn("piece", F.shiftright(F.col("turn") * pieces, 31))
    by_piece = Window.partitionBy("source", "piece").orderBy("turn", "row.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    starts = queued.groupBy("source", "piece").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("piece").alias("at"),
        (F.sum("words").over(Window.partitionBy("source").orderBy("piece")) - F.col("words")).alias("start"))
    targets = targets.select(F.col("source").alias("name"), "source_size", "target")
    timed = (
        queued.withColumn("sent", F.sum("size").over(by_piece))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select("row", "turn", "size", "source_size", "target", (F.col("start") + F.col("sent")).alias("sent"))
    )
    finish = [F.when(F.col("target") > 0, (F.col("sent") + F.col("source_size") * k) / F.col("target")).otherwise(F.lit(float(k)))
              for k in range(max_repeats)]
    timed = timed.withColumn("finish", finish[0])
    last = _last_finish(timed.select("size", F.explode(F.array(*finish)).alias("finish")), budget, pieces)
    copies = sum((F.when(f <= F.lit(last), 1).otherwise(0) for f in finish), F.lit(0))
    return timed.select("row", "source_size", "target", copies.alias("copies"), "finish", "turn")


def _last_finish(copies: DataFrame, budget: float, pieces: int) -> float:
    """The latest finish time up to which all copies fit into the budget."""
    slot = F.floor(F.least(F.col("finish"), F.lit(1e6)) * pieces)
    slots = copies.groupBy(slot.alias("slot")).agg(F.sum("size").alias("words"))
    until = F.sum("words").over(Window.orderBy("slot"))
    full = slots.select("slot", "words", until.alias("until")).filter(F.col("until") > budget).orderBy("slot").first()
    if full is None:
        return float("inf")
    left = budget - (full["until"] - full["words"])
    inside = copies.filter(slot == full["slot"]).withColumn("until", F.sum("size").over(Window.orderBy("finish")))
    end = inside.filter(F.col("until") <= left).agg(F.max("finish")).first()[0]
    return end if end is not None else full["slot"] / pieces - 1e-12


def _place_in_file(docs: DataFrame) -> list[Column]:
    """The row's number in its Parquet file, if the rows come straight from files."""
    place = F.col("_metadata.row_index")
    try:
        docs.select(place)
    except AnalysisException:
        return []
    return [place]


def mixed_documents(docs: DataFrame, max_repeats: int = 2, seed: int = 0, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their repeats, in order of virtual finish time.

    Only ids, sources and sizes are queued. What the mix takes from a source is
    the first part of its random order, so texts need no more than the turn at
    which each copy ends, and are moved once, to sort the result. Rows that share
    an id, or have none, queue by their texts and their places in their files.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"], *_place_in_file(docs))
    sized = write_and_reload(
        docs.select(key.alias("doc_id"), "source", word_count(docs["text"]).alias("size")), new_run_dir(docs.sparkSession, "document-sizes"))
    last = [F.max(F.when(F.col("copies") > k, F.col("turn"))) for k in range(max_repeats)]
    ends = mix_sources(sized, max_repeats=max_repeats, seed=seed, **options).groupBy(F.col("row.source").alias("source")).agg(
        F.struct(F.array(*last).alias("last"), F.max(F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).otherwise(1.0)).alias("pace")).alias("end"))
    turn = turn_of(F.col("key"), seed)
    copies = docs.select(key.alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row")).join(ends, F.col("row.source").eqNullSafe(F.col("source"))).select(
        "row", "end.pace", turn.alias("turn"), F.posexplode("end.last").alias("copy", "last"))
    return copies.filter("turn <= last").orderBy((F.col("copy") + F.col("turn") / 2**31) * F.col("pace")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = write_and_reload(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), new_run_dir(spark, "document-sizes"))
    mixed = mix_sources(sized)
    return mixed.select("row.doc_id", "row.size", "source_size", "target", (F.col("copies") * F.col("row.size")).alias("taken"))
