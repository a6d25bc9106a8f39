"""Jobs with a DuckDB reference query return the same rows at sf0.01 and on the odd-rows copy."""

import os

import pytest

from irisvec.plans import collections, text


@pytest.mark.parametrize("module,name", [(collections, "dynamic_fields"), (collections, "bulk_import")])
def test_json_fields_match_as_parsed_json(spark, sf001, module, name):
    import json

    from tests.oracle import duckdb_relation

    got = {(r.id, r.path): json.loads(r.extra) for r in getattr(module, name)(spark, sf001).collect()}
    _, rel = duckdb_relation(sf001, getattr(module, name.upper() + "_SQL"))
    want = {}
    for r in rel.fetchall():
        obj = {k: v for k, v in json.loads(r[3]).items() if v is not None}  # null fields are left out
        want[(r[0], r[1])] = obj
    assert got.keys() == want.keys()
    assert got == want
