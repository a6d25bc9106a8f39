"""Image ingest on a small made-up listing: scan rules, one encoder call per image, retries, balance."""

import datetime as dt
import uuid

import numpy as np
import pytest

from irisvec.operators import images as im
from irisvec.operators.encoders import PixelGridEncoder
from irisvec.session import new_work_dir
from irisvec.sources.images import  scan_listing
from tests.test_png import encode_png

PREFIX = "s3a://test-bucket/images/"
T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _png(seed, color_type=2, size=(5, 7)):
    ch = {0: 1, 2: 3, 6: 4}[color_type]
    return encode_png(np.random.default_rng(seed).integers(0, 256, size + (ch,)).astype(np.uint8), color_type)


@pytest.fixture(scope="module")
def listing(spark):
    good = _png(1)
    rows = [
        ("a.jpg", good),
        ("b b.jpg", _png(2, 0)),  # grey, space in the name
        ("c.jpg", _png(3, 6)),  # with alpha
        ("junk.jpg", b"made-up junk bytes"),
        ("empty.jpg", b""),
        ("trunc.jpg", good[:30]),
        ("UPPER.JPG", good),
        ("d.jpeg", good),
        ("_hidden.jpg", good),
        (".dot.jpg", good),
        ("sub/e.jpg", good),
        ("x" * 520 + ".jpg", good),  # path over 500 bytes
    ]
    data = [(PREFIX + name, T0, len(b), bytearray(b)) for name, b in rows]
    return spark.createDataFrame(data, "path string, modification_time timestamp, length long, content binary")


def test_scan_rules(listing):
    names = sorted(r.path[len(PREFIX):][:12] for r in scan_listing(listing, PREFIX).collect())
    assert names == ["a.jpg", "b b.jpg", "c.jpg", "empty.jpg", "junk.jpg", "trunc.jpg", "x" * 12]


def test_classify(listing):
    got = {r.path[len(PREFIX):][:8]: r.reason for r in im.classify_files(scan_listing(listing, PREFIX)).collect()}
    assert got == {
        "a.jpg": "ok",
        "b b.jpg": "ok",
        "c.jpg": "ok",
        "junk.jpg": "undecodable",
        "empty.jp": "empty",
        "trunc.jp": "undecodable",
        "x" * 8: "path_too_long",
    }


def test_one_encoder_call_per_image(spark, listing):
    acc = spark.sparkContext.accumulator(0)
    staged_dir = new_work_dir(spark, "test_stage")
    files = scan_listing(listing, PREFIX)
    out = im.embed_files(files, PixelGridEncoder(), accumulator=acc)
    out.write.parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    assert staged.count() == 7 and staged.where("vector is not null").count() == 4
    staged.count()
    assert acc.value == 4


class _BrokenModel:
    """An encoder whose model cannot load (made up for the test)."""

    name, dim, modality, cache_key = "broken", 512, "image", "broken-model"

    def load(self):
        raise OSError("model weights not found")


def test_model_that_cannot_load_fails_the_job(spark, listing):
    from pyspark.errors import PythonException

    with pytest.raises(PythonException, match="model weights not found"):
        im.embed_files(scan_listing(listing, PREFIX), _BrokenModel()).collect()
