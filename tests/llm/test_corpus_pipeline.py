"""The corpus pipeline and its ordered shards, on made-up documents and on the small given tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wayfarer.llm.mixing import curriculum, written_stretch
from wayfarer.llm.sharding import shuffle_into_shards, write_shards
from wayfarer.llm.staging import staged


def test_shards_follow_the_curriculum(spark):
    # source b comes mostly late: its weight rises from 0 while that of a falls to 0
    docs = spark.createDataFrame([(i, f"text {i} " + "w " * (i % 7), "ab"[i % 2]) for i in range(4000)],
                                 "doc_id long, text string, source string")
    run = staged(curriculum(docs, stretches=80, schedules=((2, 0), (0, 2)), share=1.6), "run")
    placed = shuffle_into_shards(run, 8, stretch=written_stretch()).select("doc_id", "source", "place.*")
    rows = placed.orderBy("shard", "slot").collect()
    assert len(rows) == run.count()
    late = [sum(r.source == "b" for r in rows if r.shard == s) / sum(r.shard == s for r in rows) for s in range(8)]
    assert late == sorted(late) and late[0] < 0.15 and late[-1] > 0.85
    places, gaps = {}, []
    for at, r in enumerate(rows):
        if r.doc_id in places:
            gaps.append(at - places[r.doc_id])
        places[r.doc_id] = at
    assert len(gaps) > 1000 and min(gaps) > len(rows) / 20
    # neighbours in the run are not neighbours in the shards
    ids = [r.doc_id for r in run.limit(60).collect()]
    assert ids != [r.doc_id for r in rows[:60]]


def test_written_shards_read_back_whole(spark, tmp_path):
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else f"t{i % 5}", "clash") for i in range(100)],
                                 "doc_id long, text string, bucket string")
    write_shards(shuffle_into_shards(docs, 3), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {r.shard: (r.n, r.last) for r in back.groupBy("shard").agg(
        F.count("*").alias("n"), F.max("slot").alias("last")).collect()} == {0: (34, 33), 1: (33, 32), 2: (33, 32)}


def test_pipeline_keeps_columns_and_removes_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "shard", "slot"]
    known = docs.select("doc_id", F.xxhash64("text").alias("h"))
    seen = out.select("doc_id", F.xxhash64("text").alias("h"))
    assert 0 < out.count() and seen.exceptAll(known.unionByName(known)).count() == 0
    assert out.groupBy(F.xxhash64("text")).agg(F.countDistinct("doc_id").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, data_root, stage):
    # made-up rows: all null, empty, blank, repeated, a very long text, and columns named like inner ones
    folder = os.path.join(data_root, "sf0.001")
    rows = [(None, None, None, None, None, None), (1, "", "en", "s", "k", 1), (2, " \n", "en", "s", "k", 2),
            (3, "word " * 60_000, "en", None, "k", 3), (4, "one two three", "en", "s", "k", 4),
            (4, "one two three", "en", "s", "k", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, part int")
    apply = dict(corpus_pipeline.STAGES)[stage]
    out = apply(spark, docs, folder)
    assert out.columns[:6] == docs.columns and set(out.select(docs.columns).distinct().collect()) <= set(docs.collect())
    assert apply(spark, docs.limit(0), folder).count() == 0
