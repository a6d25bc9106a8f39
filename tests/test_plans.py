"""Physical plans keep the shapes that matter at scale."""

import contextlib
import io
import re

from irisvec.plans import ingest_log
from irisvec.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _partitioning_keys(p: str) -> list[list[str]]:
    """Top-level expressions of every hashpartitioning(...) in a plan."""
    out = []
    for m in re.finditer(r"hashpartitioning\(", p):
        depth, items, cur = 1, [], ""
        for ch in p[m.end():]:
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
                if depth == 0:
                    break
            if ch == "," and depth == 1:
                items.append(cur.strip())
                cur = ""
            else:
                cur += ch
        out.append(items + [cur.strip()])
    return out


def test_listing_scan_never_reads_bytes(spark, sf001):
    p = plan(ingest_log.scan_images(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", p).group(1)
    assert "content" not in schema


def test_log_summaries_aggregate_before_shuffle(spark, sf001):
    p = plan(ingest_log.latest_ingest_per_path(spark, sf001))
    first_exchange = p.index("Exchange")
    assert "HashAggregate" in p[:first_exchange]
