import re
import textwrap

import duckdb

from irisvec.llm import licenses


def test_canonical_forms_meet(spark):
    mit = licenses.LICENSE_TEXTS["MIT"]
    changed = "Copyright (c) 2020 Somebody\nAll rights reserved.\n" + mit.upper().replace("LICENSE", "LICENCE").replace(",", " ;")
    texts = {
        1: mit,
        2: changed,
        3: f"Some prose.\n\n{licenses.NOTICES['MIT'][0]}\nMore prose.\nreleased UNDER the MIT licence",
        4: f"before\n\n{licenses.LICENSE_TEXTS['ISC']}",
        5: None,
        6: "",
        7: "Released under the MIT License. Not alone on its line.",
        8: licenses.NOTICES["Apache-2.0"][0],
        9: "\n\n!!\n",
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, license string")
    extra = licenses.known_digests(spark, {"Own": ["before"]})
    got = {tuple(r) for r in licenses.find_licenses(docs, extra).collect()}
    assert got == {(1, "MIT", "text", 1), (2, "MIT", "text", 1), (3, "MIT", "line", 2), (4, "Own", "paragraph", 1), (8, "Apache-2.0", "text", 1)}
    assert licenses.find_licenses(docs.limit(0), extra).collect() == []


def wrapped(text, width):
    """The text with other line lengths; paragraphs with a copyright notice stay as they are."""
    paragraphs = re.split(r"\n\s*\n", text)
    notice = re.compile(r"copyright (\(c\)|\[yyyy)", re.IGNORECASE)
    return "\n\n".join(p if notice.search(p) else textwrap.fill(p, width) for p in paragraphs)


def test_whole_licences_in_any_wrapping(spark):
    texts = [(spdx, wrapped(text, width)) for spdx, text in licenses.full_texts() for width in (60, 72, 78, 100, 10_000)]
    texts += [("MIT", f"MIT License\n\n{notice}\n\n{wrapped(licenses.LICENSE_TEXTS['MIT'], 78)}") for notice in ("Copyright (c) 2020 A", "Copyright The Authors", "© 2021 B")]
    assert {"MIT", "Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= {spdx for spdx, _ in texts}
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.known_digests(spark)).where("scope = 'text'")
    got = {(r.doc_id, r.license) for r in found.collect()}
    assert sorted({(i, spdx) for i, (spdx, _) in enumerate(texts)} ^ got) == []


def test_notices_match_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    want = set(con.sql(licenses.LICENSE_LINES_SQL).fetchall())
    found = licenses.find_document_licenses(spark, sf001).groupBy("doc_id", "license").sum("times").collect()
    assert want and {tuple(r) for r in found} == want


def test_no_python_in_the_plan(spark, sf001):
    plan = licenses.find_document_licenses(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
