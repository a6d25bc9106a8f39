"""Image files: read from storage, or select from a listing table.

``read_image_files`` is the storage reader (Spark's ``binaryFile``
source, glob on the file name, no subfolders).  ``list_image_files``
lists the same files without reading them, so that a job can choose by
path first; ``read_contents`` then opens the chosen ones only.
``scan_listing`` applies exactly the same rules to a table that already
holds such a listing, so a job can run on a snapshot of the bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irisvec.session import ensure_worker_imports
from irisvec.sources.storage import open_storage

# File bytes that one task reads, and that it holds at a time (or a single larger file).
TASK_BYTES, BATCH_BYTES = 256 * 1024 * 1024, 32 * 1024 * 1024


def glob_to_regex(glob: str) -> str:
    """A file-name glob (``*``, ``?``, ``[...]``, ``{a,b}``) as an anchored Java regex."""
    out, i = [], 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.index("]", i)
            body = glob[i + 1 : j]
            if body.startswith("!"):
                body = "^" + body[1:]
            out.append("[" + body + "]")
            i = j
        elif c == "{":
            j = glob.index("}", i)
            out.append("(?:" + "|".join(re.escape(p) for p in glob[i + 1 : j].split(",")) + ")")
            i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def file_name(path: str = "path"):
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def scan_listing(listing: DataFrame, prefix: str, glob: str = "*.jpg", recursive: bool = False) -> DataFrame:
    """Files of a listing that an ingest would read under ``prefix``.

    The name (text after the last '/') must match ``glob`` with its exact
    case; names starting with '_' or '.' are hidden, as Hadoop readers
    skip them; without ``recursive`` only files directly under the prefix
    count.  Empty files are listed.
    """
    prefix = prefix if prefix.endswith("/") else prefix + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    name = file_name("path")
    cond = F.startswith(F.col("path"), F.lit(prefix)) & name.rlike(glob_to_regex(glob))
    cond = cond & ~F.startswith(name, F.lit("_")) & ~F.startswith(name, F.lit("."))
    if not recursive:
        cond = cond & (F.instr(rest, "/") == 0)
    return listing.where(cond)


def _image_files(spark: SparkSession, uri: str, glob: str, recursive: bool) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(uri).withColumnRenamed("modificationTime", "modification_time")


def read_image_files(spark: SparkSession, uri: str, glob: str = "*.jpg", recursive: bool = False) -> DataFrame:
    """Files under ``uri`` as (path, modification_time, length, content) through the binaryFile source.

    That source passes over empty files.
    """
    return _image_files(spark, uri, glob, recursive).select("path", "modification_time", "length", "content")


def list_image_files(spark: SparkSession, uri: str, glob: str = "*.jpg", recursive: bool = False) -> DataFrame:
    """The same files as (path, modification_time, length); none is opened."""
    return _image_files(spark, uri, glob, recursive).select("path", "modification_time", "length")


def read_contents(files: DataFrame) -> DataFrame:
    """Add ``content`` to listed files (path, length and other columns), opened by the tasks.

    Tasks get files of about equal total size. A file that is gone since
    it was listed has null content; any other failure to read fails the
    job.
    """
    ensure_worker_imports(files.sparkSession)
    schema = T.StructType([*files.schema.fields, T.StructField("content", T.BinaryType())])
    path_at = files.columns.index("path")
    length_at = files.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, tuple] = {}

        def read(path: str) -> bytes | None:
            root, rest = re.match(r"((?:[a-z0-9]+:)?(?://[^/]*)?)(.*)", path, re.DOTALL).groups()
            if root not in opened:
                opened[root] = open_storage(root + "/")
            storage, base = opened[root]
            try:
                with storage.open_input_file(base.rstrip("/") + rest) as file:
                    return file.read()
            except FileNotFoundError:
                return None

        for batch in batches:
            paths, lengths = batch.column(path_at).to_pylist(), batch.column(length_at).to_pylist()
            first = size = 0
            for end, length in enumerate([*lengths[1:], None], 1):
                size += lengths[end - 1]
                if length is None or size + length > BATCH_BYTES:
                    content = pa.array([read(p) for p in paths[first:end]], pa.binary())
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, content], names=schema.names)
                    first, size = end, 0

    # rows of a listing are small, so Spark itself would leave all files to few tasks
    total = files.agg(F.sum("length")).first()[0] or 0
    return files.repartition(1 + total // TASK_BYTES, "path").mapInArrow(run, schema)
