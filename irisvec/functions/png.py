"""A small PNG reader (zlib + NumPy) for decoding inside Arrow batches.

Covers the PNG formats an image store holds: 1-16 bit grey, RGB, palette,
grey+alpha and RGBA, non-interlaced; every chunk CRC is checked so a
truncated file is an error, never a partial image.  Output is always
8-bit RGB: grey is copied to the three channels and alpha is dropped.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class DecodeError(ValueError):
    pass


def _chunks(data: bytes):
    pos = 8
    while True:
        if pos + 8 > len(data):
            raise DecodeError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise DecodeError("truncated chunk")
        body = data[pos + 8 : end]
        (crc,) = struct.unpack(">I", data[end : end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise DecodeError("bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        ftype = rows[y, 0]
        line = rows[y, 1:].astype(np.int32)
        if ftype == 0:
            cur = line
        elif ftype == 1:
            pad = (-stride) % bpp
            v = np.concatenate([line, np.zeros(pad, np.int32)]).reshape(-1, bpp)
            cur = (np.cumsum(v, axis=0) % 256).reshape(-1)[:stride]
        elif ftype == 2:
            cur = (line + prior) % 256
        elif ftype in (3, 4):
            cur = np.zeros(stride, dtype=np.int32)
            for i in range(0, stride, bpp):
                left = cur[i - bpp : i] if i >= bpp else np.zeros(min(bpp, stride - i), np.int32)
                up = prior[i : i + bpp]
                if ftype == 3:
                    pred = (left + up) // 2
                else:
                    ul = prior[i - bpp : i] if i >= bpp else np.zeros(min(bpp, stride - i), np.int32)
                    p = left + up - ul
                    pa, pb, pc = np.abs(p - left), np.abs(p - up), np.abs(p - ul)
                    pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, ul))
                cur[i : i + bpp] = (line[i : i + bpp] + pred) % 256
        else:
            raise DecodeError(f"bad filter type {ftype}")
        out[y] = cur
        prior = cur
    return out


def decode_png(data: bytes) -> tuple[int, int, np.ndarray]:
    """(width, height, uint8 array of shape (height, width, 3)) or DecodeError."""
    if not data or not data.startswith(SIGNATURE):
        raise DecodeError("not a PNG file")
    header, palette, idat, ended = None, None, [], False
    for ctype, body in _chunks(data):
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
    if header is None or not idat or not ended:
        raise DecodeError("missing IHDR, IDAT or IEND")
    width, height, depth, ctype, _, _, interlace = header
    if width == 0 or height == 0 or ctype not in _CHANNELS:
        raise DecodeError("bad image header")
    if interlace:
        raise DecodeError("interlaced PNG is not supported")
    channels = _CHANNELS[ctype]
    bits = depth * channels
    stride = (width * bits + 7) // 8
    bpp = max(1, bits // 8)
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as e:
        raise DecodeError(f"bad image data: {e}") from None
    if len(raw) < height * (stride + 1):
        raise DecodeError("image data too short")
    rows = _unfilter(np.frombuffer(raw[: height * (stride + 1)], dtype=np.uint8), height, stride, bpp)
    if depth == 16:
        px = rows.reshape(height, width, channels, 2)[..., 0]
    elif depth == 8:
        px = rows.reshape(height, width, channels)
    else:
        bitsarr = np.unpackbits(rows, axis=1)[:, : width * depth].reshape(height, width, depth)
        weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
        vals = (bitsarr * weights).sum(axis=2).astype(np.uint16)
        if ctype == 0:
            vals = vals * (255 // ((1 << depth) - 1))
        px = vals.astype(np.uint8).reshape(height, width, 1)
    if ctype == 3:
        if palette is None:
            raise DecodeError("palette image without PLTE")
        idx = px[..., 0]
        if idx.max() >= len(palette):
            raise DecodeError("palette index out of range")
        rgb = palette[idx]
    elif ctype in (0, 4):
        rgb = np.repeat(px[..., :1], 3, axis=2)
    else:
        rgb = px[..., :3]
    return width, height, np.ascontiguousarray(rgb, dtype=np.uint8)


def decode_image(data: bytes) -> tuple[int, int, np.ndarray]:
    """Decode PNG natively; other formats (JPEG) through Pillow when it is installed."""
    if data and data.startswith(SIGNATURE):
        return decode_png(data)
    try:
        import io

        from PIL import Image
    except ImportError:
        raise DecodeError("not a PNG file and no JPEG decoder is installed") from None
    try:
        img = Image.open(io.BytesIO(data))
        img.load()
        rgb = np.asarray(img.convert("RGB"), dtype=np.uint8)
    except Exception as e:
        raise DecodeError(f"undecodable image: {e}") from None
    return rgb.shape[1], rgb.shape[0], rgb
