"""Language labels against trying all labels, and on held-out texts. The mixed texts are made up for the tests."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from caretrail.llm import languages
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, language string"


def test_labels_have_the_greatest_total_of_all_labellings():
    rng = np.random.default_rng(1)
    for case in range(200):
        rows, columns = rng.integers(1, 7), rng.integers(1, 4)
        scores = -rng.integers(0, 9, (rows, columns)).astype(np.float32)
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, product(range(columns), repeat=rows)))
        assert value(languages.best_labels(scores, 3).tolist()) == best


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = languages.train(docs.where(~held_out), texts_per_language=60)
    judged = languages.with_language(docs.where(held_out), model).agg(
        F.avg((F.col("language.lang") == F.col("lang")).cast("int")).alias("right"), F.min("language.score"), F.max("language.score"))
    right, least, most = judged.first()
    assert right > 0.99 and 0 <= least <= most <= 1


def test_mixed_scripts_and_odd_texts(spark):
    english = "the house by the river was old and the people who lived there knew it well"
    german = "das alte haus am fluss war leer und niemand wusste wer dort einmal gewohnt hatte"
    greek = "το παλιό σπίτι δίπλα στο ποτάμι ήταν άδειο και κανείς δεν ήξερε ποιος έμενε εκεί"
    known = [(i, text, lang, "own") for i, (text, lang) in enumerate(
        [(english, "en"), (german, "de"), (greek, "el"), (english, "en"), (None, "en"), ("", "de"), (german, None)])]
    model = languages.train(spark.createDataFrame(known, SCHEMA))
    assert model.languages == ["de", "el", "en"]
    cases = {
        f"{english}. {german}, {german}": ("de", ["en", "de"]), f"{greek} {english[:20]}": ("el", ["el", "en"]),
        "x" * 100_000 + " the people": ("en", None), " ".join([english] * 3000): ("en", ["en"]),
        "Привет": ("de", ["de"]), None: ("und", []), "": ("und", []), "12 ½ ² _ !": ("und", []), "The HOUSE": ("en", ["en"])}
    rows = spark.createDataFrame([(i, text, None, "own") for i, text in enumerate([*cases, None])], SCHEMA)
    for row in languages.with_language(rows, model).collect():
        lang, spans = cases[row["text"]]
        found = row["language"]
        assert 0 <= found["score"] <= 1 and (found["lang"] == lang or spans is None), row["text"]
        if spans is not None:
            assert [s["lang"] for s in found["spans"]] == spans
        # Spans follow each other without a gap.
        assert all(a["end_word"] == b["first_word"] for a, b in zip(found["spans"], found["spans"][1:]))
    nothing = languages.train(rows.limit(0))
    assert [r["language"]["lang"] for r in languages.with_language(rows, nothing).collect()] == ["und"] * rows.count()
    assert languages.with_language(rows.limit(0), model).count() == 0
