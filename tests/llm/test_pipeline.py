"""The documents are made up; the insults and credentials in them stand for real ones."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijk", k=5)) for _ in range(n))
    item = text(30)
    copy = text(100)
    texts = {
        1: text(60),
        2: f"{text(30)} you are a stupid pathetic idiot {text(5)}",
        3: copy,
        4: copy + " more",
        5: f"{text(40)} {item} {text(10)}",
        6: f'{text(20)} password = "0a1b2c3d4e5f" {text(10)}',
        7: None,
        8: "",
    }
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], schema)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left = [set(texts) - {2}, set(texts) - {2, 4}, set(texts) - {2, 4, 5}, set(texts) - {2, 4, 5}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, left):
        before, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == before
        assert {r.doc_id for r in docs.collect()} == ids
    assert "0a1b2c3d4e5f" not in docs.where("doc_id = 6").first().text
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(result) == left[-1]
    assert all(r.round_trip and len(r.token_ids) == 4 * r.n_tokens for r in result.values())
