from irisvec.functions.text import clean_wikitext, cut_templates


def test_templates_of_any_length_and_depth():
    assert cut_templates("a {{" + "x" * 100_000 + "}} b") == "a  b"
    assert cut_templates("a " + "{{t|" * 50 + "}}" * 50 + " b") == "a  b"
    assert cut_templates("a {{open {{inner}} b") == "a {{open  b"
    assert cut_templates("a }} b {{c}}{{d {{e}} f {{g}} }} h") == "a }} b  h"
    assert cut_templates("") == ""


def test_long_markup_is_cleaned_in_spark(spark):
    caption = "word " * 20_000
    rows = [(1, "{{" + "x y " * 30_000 + "}} kept [[File:a.jpg|thumb|" + caption + "[[link]] end]] too"), (2, None)]
    docs = spark.createDataFrame(rows, "id int, wikitext string")
    got = {r.id: r.text for r in docs.select("id", clean_wikitext("wikitext").alias("text")).collect()}
    assert got == {1: "kept too", 2: None}
