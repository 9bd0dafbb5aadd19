"""The corpus pipeline stage by stage, on small made-up documents with odd rows and clashing column names."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti") for b in ("la", "ren", "sto", "mi", "dus", "ver", "pon", "cha")]
ITEM = "Which planet of the outer system has the strongest winds and needs the longest time to travel around the sun?"
#: Names that the stages use for columns of their own.
EXTRA = ["gone", "found_id", "size", "row", "copy", "last", "turn", "pace", "end", "lang_pred", "score", "component", "n_tokens"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(3)
    texts = {i: " ".join(rng.choice(WORDS, 80)) for i in range(1, 21)}
    texts |= {30: texts[1] + " more", 31: texts[1], 40: None, 41: "", 42: "12 !? 34", 50: texts[2][:200] + " " + ITEM}
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 5 else None, *range(len(EXTRA))) for i, t in texts.items()]
    rows.append(rows[4])  # a repeated row
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` long" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    clean = [*range(1, 21)]
    assert kept["languages"] == sorted([*clean, 5, 30, 31, 50])
    assert kept["near_duplicates"] == [*clean, 50]
    assert kept["decontamination"] == clean
    assert set(kept["source_mix"]) <= set(clean) and len(kept["source_mix"]) > len(clean)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert sorted(r.doc_id for r in tokens) == kept["source_mix"]
    ordered = sorted(tokens, key=lambda r: r.start)
    assert [r.start for r in ordered] == [0, *np.cumsum([r.n_tokens for r in ordered])[:-1]]


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def made_up(i):
    return " ".join(np.random.default_rng(i).choice(WORDS, 80))


def test_shared_and_missing_ids(spark, tmp_path):
    """Of equal texts one row stays, whatever their ids, and different texts under one id all stay."""
    rows = [(None, made_up(1)), (None, made_up(1)), (7, made_up(1)), (7, made_up(2)), (7, made_up(3)), (None, made_up(4)), (9, None), (9, None)]
    docs = spark.createDataFrame([(i, t, "xx", None) for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(7, made_up(1)), (7, made_up(2)), (7, made_up(3)), (0, made_up(4)), (9, ""), (9, "")])


def test_a_source_without_ids_meets_its_target(spark, tmp_path):
    rows = [(None, "one two three four five six", "large")] * 300 + [(i, "one two three", "small") for i in range(300)]
    spark.createDataFrame([(i, t, None, s) for i, t, s in rows], "doc_id long, text string, lang string, source string").coalesce(1).write.parquet(
        str(tmp_path / "docs"))
    mixed = corpus_pipeline.mixed_sources(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    words = {r.source: 6 * r["count"] if r.source == "large" else 3 * r["count"] for r in mixed.groupBy("source").count().collect()}
    # 150 % of 2,700 words by 5 to 2.
    assert abs(words["large"] - 4050 * 5 / 7) <= 12 and abs(words["small"] - 4050 * 2 / 7) <= 12


def test_own_columns_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.in_known_language(spark, docs, tables)
    assert kept.exceptAll(docs).count() == 0 and kept.count() > 0
