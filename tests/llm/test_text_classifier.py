import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlake.llm.text_classifier import character_ngrams, classify, document_quality, document_toxicity, fit, word_shape_ngrams
from tests.conftest import data_root

EMPTY = "doc_id long, text string, score int"


@pytest.mark.parametrize("job,mark,least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, mark, least):
    folder = f"{data_root()}/sf0.1"
    found = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right, n = found.select(F.avg((F.col(mark) == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 500 and right >= least


@pytest.mark.parametrize("ngrams", [word_shape_ngrams, character_ngrams])
def test_odd_rows_get_scores_and_the_folds_hold(spark, ngrams):
    rng = random.Random(3)
    texts = [None, "", " \n", "é" * 9, "Ünïcode 漢字 🙂 text", "word " * 100_000, "a"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, texts[3], 1)]
    rows += [(i, " ".join(rng.choice(["fine", "words", "here", "badterm!" if i % 2 else "good"]) for _ in range(30)), 1) for i in range(100, 400)]
    docs = spark.createDataFrame(rows, EMPTY).repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100, 400)] + [(None, 1), (101, None), (102, 7), (9999, 1)], "doc_id long, label int")
    found = classify(docs, labels, ngrams, folds=3, fold=1).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    judged = [r for r in found if r.doc_id is not None and r.doc_id >= 100]
    assert np.mean([r.predicted == r.doc_id % 2 for r in judged if r.held_out]) > 0.95
    unknown = classify(docs, labels.where("label = 1"), ngrams, folds=3, fold=1)
    assert {r.score for r in unknown.collect()} == {0.5}
    assert classify(docs.limit(0), labels, ngrams, folds=3, fold=1).count() == 0


def test_telling_features_get_weights_of_their_class():
    model = fit([np.array([i % 2, 5]) for i in range(40)], np.arange(40) % 2 == 1)
    assert model.scale[1] > 0 > model.scale[0] and model.scale[5] == 0
    margins = model.margins(np.array([0, 1]), np.array([1, 0]), 3)
    assert margins[0] > 0 > margins[1]
