"""The whole pipeline on made-up documents with known faults."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_remove_copies_leaks_and_secrets_and_keep_the_rest(spark, scratch):
    rng = random.Random(9)
    prose = [" ".join(f"word{rng.randrange(900)}" for _ in range(150)) for _ in range(40)]
    item = " ".join(f"quiz{i}" for i in range(30))
    texts = [*prose, prose[0], prose[1] + " " + item, prose[2] + " more password=hunter22", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, _toxicity int")
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    found = corpus_pipeline.run(spark, scratch)
    kept = {r["doc_id"] for r in found.collect()}
    assert set(range(1, 40)) - {2} <= kept and not {40, 41, 44} & kept and 43 in kept
    assert found.where(~F.col("intact")).count() == 0


def test_stages_keep_columns_and_one_of_repeated_rows(spark, scratch):
    rng = random.Random(10)
    prose = [" ".join(f"word{rng.randrange(900)}" for _ in range(150)) for _ in range(5)]
    rows = [(i, text, "en", "s", len(text), 1.0, 2, 3, 4) for i, text in enumerate([*prose, prose[0]])]
    docs = spark.createDataFrame(rows + rows[:2] + [(None, "own", None, None, None, 1.0, 2, 3, 4)] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "toxicity double, secrets int, sure int, _weak int")
    spark.createDataFrame([(0, "none of this")], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    kept = {name: stage(spark, docs, scratch) for name, stage in corpus_pipeline.STAGES[:-1]}
    assert all(stage.columns == docs.columns for stage in kept.values())
    ids = sorted((row["doc_id"] for row in kept.pop("near duplicates").collect()), key=str)
    assert ids == [0, 1, 2, 3, 4, None, None]
    assert all(stage.where("toxicity = 1 and secrets = 2 and sure = 3 and _weak = 4").count() == 10 for stage in kept.values())
