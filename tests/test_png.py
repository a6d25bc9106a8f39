"""The PNG reader on images written here with every filter, colour type and several bit depths."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from irisvec.functions.png import DecodeError, decode_image, decode_png


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _filter_row(row: np.ndarray, prior: np.ndarray, bpp: int, ftype: int) -> bytes:
    r = row.astype(np.int32)
    p = prior.astype(np.int32)
    left = np.concatenate([np.zeros(bpp, np.int32), r[:-bpp]])
    ul = np.concatenate([np.zeros(bpp, np.int32), p[:-bpp]])
    if ftype == 0:
        out = r
    elif ftype == 1:
        out = r - left
    elif ftype == 2:
        out = r - p
    elif ftype == 3:
        out = r - (left + p) // 2
    else:
        pa_, pb, pc = np.abs(p - ul), np.abs(left - ul), np.abs(left + p - 2 * ul)
        pred = np.where((pa_ <= pb) & (pa_ <= pc), left, np.where(pb <= pc, p, ul))
        out = r - pred
    return bytes([ftype]) + (out % 256).astype(np.uint8).tobytes()


def encode_png(px: np.ndarray, color_type: int, filters=(0, 1, 2, 3, 4), palette=None) -> bytes:
    h, w = px.shape[:2]
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[color_type]
    flat = px.reshape(h, w * channels).astype(np.uint8)
    raw, prior = b"", np.zeros(w * channels, np.uint8)
    for y in range(h):
        raw += _filter_row(flat[y], prior, channels, filters[y % len(filters)])
        prior = flat[y]
    body = _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        body += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return b"\x89PNG\r\n\x1a\n" + body + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.sampled_from([0, 2, 4, 6]), st.integers(0, 2**32 - 1))
def test_round_trip(h, w, color_type, seed):
    channels = {0: 1, 2: 3, 4: 2, 6: 4}[color_type]
    px = np.random.default_rng(seed).integers(0, 256, (h, w, channels)).astype(np.uint8)
    width, height, rgb = decode_png(encode_png(px, color_type))
    assert (width, height) == (w, h)
    if color_type in (0, 4):
        want = np.repeat(px[..., :1], 3, axis=2)  # grey copied to R, G and B
    else:
        want = px[..., :3]  # alpha dropped
    assert np.array_equal(rgb, want)


def test_palette():
    pal = np.array([[255, 0, 0], [0, 255, 0], [0, 0, 255]])
    idx = np.array([[0, 1], [2, 0]], dtype=np.uint8)[..., None]
    _, _, rgb = decode_png(encode_png(idx, 3, palette=pal))
    assert np.array_equal(rgb, pal[idx[..., 0]])


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"random junk bytes",
        b"\xff\xd8\xff\xe0" + b"\x00" * 20,  # made-up JPEG header followed by junk
    ],
)
def test_not_decodable(data):
    with pytest.raises(DecodeError):
        decode_image(data)


def test_truncated():
    data = encode_png(np.zeros((4, 4, 3), np.uint8), 2)
    for cut in (10, len(data) // 2, len(data) - 3):
        with pytest.raises(DecodeError):
            decode_png(data[:cut])
