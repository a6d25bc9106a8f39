"""Images pass through a task a few at a time, however many files an Arrow batch holds."""

import numpy as np
import pyarrow as pa

from irisvec.operators import images as im
from tests.test_png import encode_png


def _files(n):
    png = encode_png(np.full((4, 4, 3), 90, dtype=np.uint8), 2)
    return pa.RecordBatch.from_pydict({"path": [f"p{i}" for i in range(n)], "content": [png] * (n - 1) + [b"x"]})


def test_tensors_are_returned_in_small_batches():
    out = list(im._embed_kernel(None, None, True, True)([_files(40)]))
    assert max(b.num_rows for b in out) <= im.TENSOR_BATCH
    assert [p for b in out for p in b.column(0).to_pylist()] == [f"p{i}" for i in range(39)]


def test_encoders_get_few_tensors_at_a_time():
    from irisvec.operators.encoders import default_pooled_encoder

    out = list(im._embed_kernel(default_pooled_encoder(), None, True)([_files(70)]))
    assert [b.num_rows for b in out] == [im.ENCODE_BATCH, 70 - im.ENCODE_BATCH]
    assert [e is None for b in out for e in b.column(2).to_pylist()] == [True] * 69 + [False]
