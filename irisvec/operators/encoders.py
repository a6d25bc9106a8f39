"""Encoders: picklable factories that load a model once per Python worker.

An encoder states its ``name``, ``dim`` and ``modality`` and, when
loaded, returns a function from a list of inputs (RGB arrays or strings)
to a float32 matrix.  Loaded models are cached per worker process, keyed
by the encoder's name, so each model loads once per worker however many
tasks run there.  A model that fails to load raises, failing the job;
only per-input errors are isolated by the callers.

Two deterministic stand-ins ship with the library because no network
weights are bundled:

* ``PixelGridEncoder`` - the image is averaged onto a small grid and
  projected with a fixed seeded Gaussian matrix;
* ``HashingTextEncoder`` - signed feature hashing of tokens (Weinberger
  et al., 2009), cut at the encoder's token limit.

They exercise the dataflow (batching, errors, schemas, search); they do
not share a semantic space.  Real models plug in through ``OnnxEncoder``
or any object with the same interface.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Optional

import numpy as np

_LOADED: dict[str, Callable] = {}


def loaded(encoder) -> Callable:
    """The encoder's batch function, loading it at most once in this process."""
    fn = _LOADED.get(encoder.cache_key)
    if fn is None:
        fn = encoder.load()
        _LOADED[encoder.cache_key] = fn
    return fn


@dataclass(frozen=True)
class PixelGridEncoder:
    """Stand-in image encoder: a ``grid`` x ``grid`` RGB average, projected to ``dim`` floats."""

    name: str = "pixel-grid-512"
    dim: int = 512
    grid: int = 16
    seed: int = 7
    nonnegative: bool = False
    modality: str = "image"

    @property
    def cache_key(self) -> str:
        return f"{self.name}/{self.dim}/{self.grid}/{self.seed}/{self.nonnegative}"

    def load(self) -> Callable:
        from irisvec.functions.resample import resize

        rng = np.random.default_rng(self.seed)
        proj = rng.standard_normal((self.grid * self.grid * 3, self.dim)) / np.sqrt(self.grid * self.grid * 3)
        grid, nonneg = self.grid, self.nonnegative

        def encode(images: list) -> np.ndarray:
            feats = np.stack([resize(img, grid, grid).reshape(-1) / 255.0 - 0.5 for img in images])
            out = feats @ proj
            if nonneg:
                out = np.maximum(out, 0.0)
            return out.astype(np.float32)

        return encode


@dataclass(frozen=True)
class PooledTensorEncoder:
    """Stand-in for the legacy pooled encoder: non-negative features of the normalised 3x224x224 tensor."""

    name: str = "pooled-grid-2048"
    dim: int = 2048
    pool: int = 14
    seed: int = 11
    modality: str = "image"
    input: str = "tensor"

    @property
    def cache_key(self) -> str:
        return f"{self.name}/{self.dim}/{self.pool}/{self.seed}"

    def load(self) -> Callable:
        rng = np.random.default_rng(self.seed)
        n_in = 3 * self.pool * self.pool
        proj = rng.standard_normal((n_in, self.dim)) / np.sqrt(n_in)
        pool = self.pool

        def encode(tensors: list) -> np.ndarray:
            feats = []
            for t in tensors:
                c, h, w = t.shape
                feats.append(t.reshape(c, pool, h // pool, pool, w // pool).mean(axis=(2, 4)).reshape(-1))
            return np.maximum(np.stack(feats) @ proj, 0.0).astype(np.float32)

        return encode


@dataclass(frozen=True)
class HashingTextEncoder:
    """Stand-in text encoder: signed token hashing into ``dim`` buckets, first ``max_tokens`` tokens only."""

    name: str = "hashing-text-512"
    dim: int = 512
    max_tokens: int = 77
    modality: str = "text"

    @property
    def cache_key(self) -> str:
        return f"{self.name}/{self.dim}/{self.max_tokens}"

    def load(self) -> Callable:
        import re

        import xxhash

        pattern = re.compile(r"[^\W_]+", re.UNICODE)
        dim, limit = self.dim, self.max_tokens

        def encode(texts: list) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float64)
            for i, t in enumerate(texts):
                for tok in pattern.findall(t.lower())[:limit]:
                    h = xxhash.xxh64_intdigest(tok.encode("utf-8"))
                    out[i, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
            return out.astype(np.float32)

        return encode


@dataclass(frozen=True)
class OnnxEncoder:
    """A real model exported to ONNX, run with onnxruntime; ``prepare`` turns inputs into the model's feed."""

    name: str
    dim: int
    model_path: str
    modality: str
    input_name: Optional[str] = None
    prepare: Optional[Callable] = field(default=None, compare=False)

    @property
    def cache_key(self) -> str:
        return f"{self.name}@{self.model_path}"

    def load(self) -> Callable:
        import onnxruntime as ort

        session = ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
        input_name = self.input_name or session.get_inputs()[0].name
        prepare = self.prepare

        def encode(inputs: list) -> np.ndarray:
            feed = prepare(inputs) if prepare else np.stack(inputs)
            return np.asarray(session.run(None, {input_name: feed})[0], dtype=np.float32)

        return encode


# The encoder whose vectors the image collection holds, by the name stored with each vector.
COLLECTION_ENCODER = "clip-ViT-B-32"

# CLIP's published input statistics (per RGB channel) and sizes.
CLIP_MEAN = (0.48145466, 0.4578275, 0.40821073)
CLIP_STD = (0.26862954, 0.26130258, 0.27577711)
CLIP_IMAGE_SIZE = 224
CLIP_CONTEXT_TOKENS = 77

# Session settings naming exported model files; when set (and present) they replace the stand-ins.
CLIP_IMAGE_MODEL_CONF = "irisvec.encoder.clip.imageModel"
CLIP_TEXT_MODEL_CONF = "irisvec.encoder.clip.textModel"
CLIP_TOKENIZER_CONF = "irisvec.encoder.clip.tokenizer"


def clip_image_batch(images: list) -> np.ndarray:
    """CLIP's image input: shorter side to 224, centre crop 224, scale to [0, 1], normalise; (n, 3, 224, 224)."""
    from irisvec.functions.resample import resize

    out = []
    size = CLIP_IMAGE_SIZE
    for img in images:
        h, w = img.shape[:2]
        nh, nw = (size, max(size, round(w * size / h))) if h <= w else (max(size, round(h * size / w)), size)
        top, left = (nh - size) // 2, (nw - size) // 2
        r = resize(img, nh, nw, slice(top, top + size), slice(left, left + size))
        c = (r / 255.0 - np.array(CLIP_MEAN)) / np.array(CLIP_STD)
        out.append(c.transpose(2, 0, 1))
    return np.ascontiguousarray(np.stack(out), dtype=np.float32)


def clip_text_batch(tokenizer_path: str) -> Callable:
    """A text batch function: token ids padded or cut to CLIP's 77-token context (text beyond it is dropped)."""

    def prepare(texts: list) -> np.ndarray:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(tokenizer_path)
        tok.enable_truncation(CLIP_CONTEXT_TOKENS)
        tok.enable_padding(length=CLIP_CONTEXT_TOKENS)
        return np.array([e.ids for e in tok.encode_batch(list(texts))], dtype=np.int64)

    return prepare


def _conf(name: str) -> Optional[str]:
    """The file a setting names, or None when it is not set; a file that is missing is an error."""
    import os

    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    value = spark.conf.get(name, None) if spark is not None else None
    if value and not os.path.exists(value):
        raise FileNotFoundError(f"{name} names {value}, which does not exist")
    return value or None


def default_image_encoder():
    """The exported CLIP image model when the session names one, else the pixel-grid stand-in."""
    path = _conf(CLIP_IMAGE_MODEL_CONF)
    if path:
        return OnnxEncoder(COLLECTION_ENCODER, 512, path, "image", prepare=clip_image_batch)
    return PixelGridEncoder()


def default_text_encoder():
    """The exported CLIP text model (with its tokenizer) when the session names them, else the hashing stand-in."""
    path, tok = _conf(CLIP_TEXT_MODEL_CONF), _conf(CLIP_TOKENIZER_CONF)
    if path and tok:
        return OnnxEncoder(COLLECTION_ENCODER, 512, path, "text", prepare=clip_text_batch(tok))
    return HashingTextEncoder()


def default_pooled_encoder() -> PooledTensorEncoder:
    return PooledTensorEncoder()
