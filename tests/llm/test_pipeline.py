"""Stages of the corpus pipeline."""

import corpus_pipeline


def test_a_task_of_the_last_stage_needs_one_python_process(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (3, "naïve 日本")], "doc_id long, text string")
    found = corpus_pipeline.encode(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.decoded for r in found.collect()} == {1: "one text", 2: "", 3: "naïve 日本"}
