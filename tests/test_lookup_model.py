"""The trained lookup: its answers."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from repolook.operators import classifier as clf

NAMES = ["alpha-db", "beta_tool", "gamma kit", "delta", "naïve-store", "epsilon-cache-of-long-names", "", "zeta7"]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(list(enumerate(NAMES)), "class_id int, key string")


def test_answers_are_those_of_the_mllib_model(spark, catalog):
    model = clf.fit_lookup_classifier(catalog, hidden=9, max_iter=6)
    texts = spark.createDataFrame([(i, t) for i, t in enumerate([*NAMES, "ALPHA-DB", "alpha 😀", " delta ", "x" * 90, None] * 90)],
                                  "msg_id int, text string")
    scored = model.transform(clf.with_bits(texts, "text")).select(
        "msg_id", F.col("prediction").cast("int"), F.array_max(vector_to_array("probability")))
    expected = {r[0]: (r[1], r[2]) for r in scored.collect()}
    got = {r.msg_id: (r.class_id, r.score) for r in clf.predict(model, texts, "text").collect()}
    assert got.keys() == expected.keys() and len(got) == texts.count()
    assert all(got[i][0] == expected[i][0] and abs(got[i][1] - expected[i][1]) < 1e-12 for i in got)
