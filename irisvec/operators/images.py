"""Image files to pixels, tensors and vectors inside Arrow batches.

Decoding, preprocessing and encoding are fused into one ``mapInArrow``
right after the scan: file bytes and pixels never cross a shuffle, only
(path, vector) rows leave the task.  Each image is decoded and encoded
exactly once; a file that fails gives an error row instead of failing
the task, while an encoder that cannot load fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.functions.png import DecodeError, decode_image
from irisvec.functions.resample import preprocess as _preprocess
from irisvec.operators.encoders import loaded
from irisvec.session import ensure_worker_imports

# Images decoded at a time inside a task, and encoded per model call: their pixels are all that a task holds.
ENCODE_BATCH = 64
# Whole tensors given back at a time: each has 150,528 floats.
TENSOR_BATCH = 16

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)
STATUS_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType())]
)
TENSOR_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("tensor", T.ArrayType(T.FloatType()))])
VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ]
)


def _safe_decode(content):
    if content is None or len(content) == 0:
        return None, "empty file"
    try:
        w, h, rgb = decode_image(content)
        return (w, h, rgb), None
    except DecodeError as e:
        return None, str(e) or "undecodable image"
    except Exception as e:  # a codec bug on one file must not fail the run
        return None, f"decoder error: {type(e).__name__}: {e}"


def _few_at_a_time(batches, images: int = ENCODE_BATCH):
    """The rows of the batches in runs of at most ``images``."""
    for rb in batches:
        for start in range(0, rb.num_rows, images):
            yield rb.slice(start, images)


def _decode_kernel(with_pixels: bool):
    def kernel(batches):
        import pyarrow as pa

        for rb in _few_at_a_time(batches):
            paths = rb.column(0).to_pylist()
            contents = rb.column(1).to_pylist()
            out = {"path": [], "width": [], "height": [], "pixels": [], "error": []}
            for p, c in zip(paths, contents):
                img, err = _safe_decode(c)
                out["path"].append(p)
                out["error"].append(err)
                if img is None:
                    out["width"].append(None)
                    out["height"].append(None)
                    out["pixels"].append(None)
                else:
                    out["width"].append(img[0])
                    out["height"].append(img[1])
                    out["pixels"].append(img[2].tobytes() if with_pixels else None)
            if with_pixels:
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                    [("path", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                     ("pixels", pa.binary()), ("error", pa.string())]))
            else:
                yield pa.RecordBatch.from_pydict(
                    {"path": out["path"], "ok": [e is None for e in out["error"]], "error": out["error"]},
                    schema=pa.schema([("path", pa.string()), ("ok", pa.bool_()), ("error", pa.string())]),
                )

    return kernel


def decode(files: DataFrame) -> DataFrame:
    """(path, width, height, pixels, error) per file: RGB bytes row by row, or the decode error."""
    ensure_worker_imports(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_kernel(True), DECODED_SCHEMA)


def decode_status(files: DataFrame) -> DataFrame:
    """(path, ok, error) per file, without keeping pixels."""
    ensure_worker_imports(files.sparkSession)
    return files.select("path", "content").mapInArrow(_decode_kernel(False), STATUS_SCHEMA)


def quarantine_reason(length: Column, decoded_ok: Column, path: Column, max_path_bytes: int) -> Column:
    return (
        F.when(length == 0, "empty")
        .when(~decoded_ok, "undecodable")
        .when(F.octet_length(path) > max_path_bytes, "path_too_long")
        .otherwise("ok")
    )


def classify_files(files: DataFrame, max_path_bytes: int = 500) -> DataFrame:
    """(path, length, reason) per file: empty, undecodable, path_too_long or ok."""
    status = decode_status(files).select("path", F.col("ok").alias("_ok"))
    # Paths are unique in a listing; the join is on the same partitioning as the scan's output.
    return files.select("path", "length").join(status, on="path").select(
        "path", "length", quarantine_reason(F.col("length"), F.col("_ok"), F.col("path"), max_path_bytes).alias("reason")
    )


def _embed_kernel(encoder, accumulator, tensor_input: bool, with_tensor_only: bool = False):
    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        fn = None if with_tensor_only else loaded(encoder)
        for rb in _few_at_a_time(batches, TENSOR_BATCH if with_tensor_only else ENCODE_BATCH):
            paths = rb.column(0).to_pylist()
            contents = rb.column(1).to_pylist()
            errors = [None] * len(paths)
            inputs, where = [], []
            for i, c in enumerate(contents):
                img, err = _safe_decode(c)
                if img is None:
                    errors[i] = err
                    continue
                try:
                    inputs.append(_preprocess(img[2]) if tensor_input else img[2])
                    where.append(i)
                except Exception as e:
                    errors[i] = f"preprocess error: {type(e).__name__}: {e}"
            vectors = [None] * len(paths)
            if with_tensor_only:
                for j, i in enumerate(where):
                    vectors[i] = inputs[j].reshape(-1)
            else:
                try:
                    results = list(zip(where, fn(inputs))) if inputs else []
                except Exception:
                    results = []
                    for i, image in zip(where, inputs):
                        try:
                            results.append((i, fn([image])[0]))
                        except Exception as e:
                            errors[i] = f"encoder error: {type(e).__name__}: {e}"
                for i, v in results:
                    vectors[i] = v
                if accumulator is not None:
                    accumulator.add(len(where))
            vec_arr = pa.array(
                [None if v is None else np.asarray(v, dtype=np.float32) for v in vectors],
                pa.list_(pa.float32()),
            )
            if with_tensor_only:
                ok = [v is not None for v in vectors]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()).filter(pa.array(ok)), vec_arr.filter(pa.array(ok))],
                    names=["path", "tensor"],
                )
            else:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()), vec_arr, pa.array(errors, pa.string()), *rb.columns[2:]],
                    names=["path", "vector", "error", *rb.schema.names[2:]],
                )

    return kernel


def with_encoder_metadata(df: DataFrame, encoder, column: str = "vector") -> DataFrame:
    """Record the encoder's name and dimension in the vector column's metadata (kept in Parquet)."""
    meta = {"encoder": encoder.name, "dim": encoder.dim, "modality": encoder.modality}
    return df.withColumn(column, F.col(column).alias(column, metadata=meta))


def embed_files(
    files: DataFrame, encoder, accumulator=None, tensor_input: bool | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(path, vector, error) per file; vector null and error set when decode or encode failed.

    Encoders whose ``input`` is 'tensor' get the legacy normalised 3x224x224
    tensor, others the RGB pixels. Columns named in ``keep`` follow.
    """
    ensure_worker_imports(files.sparkSession)
    if tensor_input is None:
        tensor_input = getattr(encoder, "input", "rgb") == "tensor"
    schema = T.StructType([*VECTOR_SCHEMA.fields, *(files.schema[name] for name in keep)])
    out = files.select("path", "content", *keep).mapInArrow(_embed_kernel(encoder, accumulator, tensor_input), schema)
    return with_encoder_metadata(out, encoder)


def preprocess_files(files: DataFrame) -> DataFrame:
    """(path, tensor): the legacy encoder's normalised 3x224x224 input, channel-major."""
    ensure_worker_imports(files.sparkSession)
    return files.select("path", "content").mapInArrow(_embed_kernel(None, None, True, True), TENSOR_SCHEMA)


def encoder_of(df: DataFrame, column: str = "vector") -> str | None:
    """The encoder name recorded in a vector column's metadata."""
    return df.schema[column].metadata.get("encoder")
