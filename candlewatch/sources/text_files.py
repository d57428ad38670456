"""Folders of text files as a table of lines (``path``, ``line_no``, ``line``), and back.

``path`` is relative to the folder and ``line_no`` counts from 1.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write each ``path`` as one file below ``folder``, lines in order, replacing a file of that name.

    A file appears under its name only when it is complete, so a repeated task does no harm.  Rows with a null path
    are left out and a null line is written as an empty one.  A path that leads out of the folder raises ValueError.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        name, part, out = None, None, None
        for batch in batches:
            for path, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if path != name:
                    if out:
                        out.close()
                        system.move(part, posixpath.join(root, name))
                    if posixpath.isabs(path) or posixpath.normpath(path).startswith(".."):
                        raise ValueError(f"{path}: not below the output folder")
                    name, place = path, posixpath.dirname(posixpath.join(root, path))
                    system.create_dir(place, recursive=True)
                    part = posixpath.join(place, f".{uuid.uuid4().hex}.part")
                    out = system.open_output_stream(part)
                out.write((line or "").encode() + b"\n")
        if out:
            out.close()
            system.move(part, posixpath.join(root, name))
            yield pa.RecordBatch.from_arrays([pa.array([name])], names=["path"])

    ordered = lines.filter("path is not null").repartition("path").sortWithinPartitions("path", "line_no")
    ordered.select("path", "line").mapInArrow(write, "path string").write.format("noop").mode("overwrite").save()


def _plain_path(spark: SparkSession, folder: str) -> str:
    """``folder`` in full, without its scheme and leading slashes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString().split(":", 1)[1].strip("/")


def read_text_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The lines of all files below ``folder``, numbered; names that begin with a dot or underscore are skipped.

    Large files are read by several tasks.  The lines are first written to ``store`` (a new folder) with the place at
    which their task met them; the numbers then follow from the line counts of the earlier parts of each file.
    """
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    root = _plain_path(spark, folder)
    decoded = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # a plus is no space in a path
    full = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "")
    raw.select(
        F.substring(full, F.lit(len(root) + 2), F.length(full)).alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    ).write.parquet(store)
    placed = spark.read.parquet(store)
    parts = placed.groupBy("path", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(offsets, ["path", "_block"]).select("path", (F.col("_place") + F.col("_shift")).alias("line_no"), "line")
