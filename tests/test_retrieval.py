"""Query encoding rules, mixed-kind ranking, fusion, context budgets and answers on small made-up inputs."""

import numpy as np
from irisvec.plans.text import build_context
from tests.test_png import encode_png

REQ_SCHEMA = (
    "request_id long, mode string, query_text string, image_path string, query_vector array<float>, text_weight double"
)


def _files(spark):
    png = encode_png(np.random.default_rng(0).integers(0, 256, (4, 4, 3)).astype(np.uint8), 2)
    return spark.createDataFrame(
        [("img/a.jpg", 1, bytearray(png)), ("img/bad.jpg", 3, bytearray(b"junk"))],  # made-up files
        "path string, length long, content binary",
    )


def test_context_budget(spark):
    hits = spark.createDataFrame([(1, 100, 1), (1, 101, 2), (1, 102, 3), (2, 103, 1)], "request_id long, passage_id long, rank int")
    ps = spark.createDataFrame(
        [(100, "a", 600), (101, "b", 400), (102, "c", 1), (103, "d", 1500)], "passage_id long, text string, n_words int"
    )
    got = {r.request_id: (r.context, r.passages, r.words) for r in build_context(hits, ps, 1000).collect()}
    assert got[1] == ("a\n\nb", 2, 1000)
    assert got[2] == ("d", 1, 1500)  # the first passage is always taken


def test_texts_beyond_the_budget_are_not_read(spark):
    """The running word count is taken over numbers alone, so its window sorts no texts."""
    hits = spark.createDataFrame([(1, 100, 1), (1, 101, 2)], "request_id long, passage_id long, rank int")
    ps = spark.createDataFrame([(100, "a", 600), (101, "b", 500)], "passage_id long, text string, n_words int")
    plan = build_context(hits, ps, 1000)._jdf.queryExecution().optimizedPlan().toString()
    window = plan[plan.index("Window ") :]
    assert "text#" not in window.split("LogicalRDD")[0]
    assert [r.context for r in build_context(hits, ps, 1000).collect()] == ["a"]
