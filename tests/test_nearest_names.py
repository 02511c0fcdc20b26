"""The nearest catalog name of each request, against a plain edit distance."""

import random

from repolook.operators import classifier as clf


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row, above = [i], row
        for j, y in enumerate(b, start=1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def made_up_names(seed: int, n: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("aab_c-é😀", k=rng.randint(0, longest))) for _ in range(n)]


def test_nearest_keys_equal_a_plain_search():
    for keys, texts in ((made_up_names(1, 150, 14), made_up_names(2, 300, 25)), (["", "a"], ["", "b", "ab"]),
                        (["x" * 63, "x" * 62 + "y"], ["x" * 61, "y" * 64, "x" * 62 + "y"])):
        expected = [min((plain_distance(t, k), j) for j, k in enumerate(keys)) for t in texts]
        assert clf._BitKeys(keys).nearest(texts) == expected


def test_each_text_is_compared_once_and_answers_every_request(spark):
    keys = ["graph-db", "graph_db", "", "tiny kit", "z" * 70]
    texts = ["graph+db", "GRAPH-DB", "tinykit", "q" * 200, "z" * 69, "graph+db", "graph+db", " "]
    catalog = spark.createDataFrame(list(enumerate(keys)), "class_id int, key string")
    requests = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 40)], "msg_id int, text string")
    nearest = clf.nearest_names(requests, catalog)
    got = {r.msg_id: (r.distance, r.class_id, r.text) for r in nearest.collect()}
    assert len(got) == nearest.count() == 40 * len(texts)
    for i, (distance, class_id, text) in got.items():
        assert (distance, class_id) == min((plain_distance(text.lower(), k), j) for j, k in enumerate(keys)) and text == texts[i % 8]
    # The comparison runs on the distinct texts, below the join to the requests.
    plan = nearest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("ArrowEvalPython") < plan.rindex("Aggregate [_asked")
