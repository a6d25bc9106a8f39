"""Change-feed merges on hand-made feeds: latest change wins whatever the arrival order."""

import datetime as dt

from irisvec.operators import changes as ch

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
START_SCHEMA = "id long, path string, category string, vector array<float>, article_id long, attrs string, created_at timestamp"
FEED_SCHEMA = (
    "change_id long, id long, op string, path string, category string, vector array<float>, "
    "changed_at timestamp, arrived_at timestamp"
)


def _t(h):
    return T0 + dt.timedelta(hours=h)


def test_apply_changes(spark):
    v = [1.0, 0.0]
    start = spark.createDataFrame(
        [(1, "a", "x", v, 10, "{}", _t(0)), (2, "b", "x", v, 20, None, _t(0)), (3, "c", "y", v, None, None, _t(0))],
        START_SCHEMA,
    )
    feed = spark.createDataFrame(
        [
            (100, 1, " UPSERT ", "a2", "z", [0.0, 1.0], _t(2), _t(9)),  # arrives late but is the newest for id 1
            (101, 1, "delete", None, None, None, _t(1), _t(1)),
            (102, 2, "delete", None, None, None, _t(3), _t(3)),
            (103, 2, "upsert", "b2", "x", [1.0, 1.0], _t(3), _t(4)),  # same time as the delete, larger change_id wins
            (104, 4, "upsert", "d", "y", [0.0, 2.0], _t(1), _t(1)),
            (104, 4, "upsert", "d", "y", [0.0, 2.0], _t(1), _t(1)),  # redelivered copy
            (105, 3, "upsert", "c2", "y", [0.0, 0.0], _t(5), _t(5)),  # zero vector: ignored
            (106, None, "delete", None, None, None, _t(5), _t(5)),  # no key: ignored
            (107, 3, "merge", None, None, None, _t(6), _t(6)),  # unknown op: ignored
        ],
        FEED_SCHEMA,
    )
    out = {r.id: r for r in ch.apply_changes(start, feed, dim=2).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1].path == "a2" and out[1].article_id is None and out[1].created_at == _t(2).replace(tzinfo=None)  # read back as naive UTC
    assert out[2].path == "b2"
    assert out[3].path == "c" and out[3].article_id is None
    assert out[4].path == "d"
    ignored = {r.change_id: r.reason for r in ch.ignored_changes(feed, 2).collect()}
    assert ignored == {105: "bad_vector", 106: "null_key", 107: "unknown_op"}
    counts = ch.change_counts(start, feed, 2).collect()[0]
    assert (counts.upserted, counts.inserted, counts.deleted, counts.ignored) == (2, 1, 0, 3)


def test_deletes_ignore_time(spark):
    start = spark.createDataFrame([(1, "a", "x", [1.0], None, None, _t(9))], START_SCHEMA)
    feed = spark.createDataFrame([(1, 1, "Delete", None, None, None, _t(0), _t(0))], FEED_SCHEMA)
    assert ch.apply_deletes(start, feed).count() == 0


def test_few_changes_leave_the_collection_where_it_was_read(spark):
    start = spark.createDataFrame([(i, "a", "x", [1.0], None, None, _t(0)) for i in range(40)], START_SCHEMA)
    feed = spark.createDataFrame([(i, i, "upsert", "b", "x", [2.0], _t(1), _t(1)) for i in range(30, 50)], FEED_SCHEMA)
    winners = ch.upsert_rows(ch.latest_per_key(ch.normalized_changes(feed)), start.columns)
    kept = ch.without_keys(start, winners)
    assert {r.id for r in kept.collect()} == set(range(30))
    # rows that are shuffled for a join that then needs no shuffle come back in a few tasks
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
