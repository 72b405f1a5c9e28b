"""Text files as numbered lines, and ordered lines as one text file.

``read_lines`` reads every wanted file of a folder tree.  Spark cuts large files into blocks that
different tasks read, so a line's number is its place within its block plus the lines in the blocks
before it; only one count for each block is gathered.  ``write_lines`` sorts and writes in many tasks
and then joins the parts in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PLACE = (1 << 33) - 1  # the bits of a generated id that count the rows of its partition


def _relative(spark: SparkSession, folder: str, path):
    """A file's path below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    return F.substr(F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", ""), F.lit(len(root) + 2))


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``(file_path, bytes)`` of the files at any depth whose name matches ``pattern``, but empty ones."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    return files.select(_relative(spark, folder, F.col("path")).alias("file_path"), F.col("length").alias("bytes"))


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``(file_path, line_no, line)`` of the files at any depth whose name matches ``pattern``.

    Lines end with a line feed, or a carriage return and a line feed; empty lines count.  Paths are
    relative to ``folder``.  As everywhere in Spark, names that begin with ``_`` or ``.`` are left out.
    """
    text = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    rows = text.select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE)).alias("place"),
    )
    blocks = rows.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    # Paths come percent-encoded here; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    return rows.join(blocks, ["file", "block"]).select(
        _relative(spark, folder, path).alias("file_path"), (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )


def write_lines(rows: DataFrame, line: str, order: list[str], folder: str, name: str, header: str | None = None) -> str:
    """Write column ``line`` in ``order`` as the one file ``name`` of ``folder``, after ``header`` if given.

    The file appears, or replaces an earlier one, in one step.  Returns its path.
    """
    spark = rows.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    draft = "{}/draft-{}".format(folder.rstrip("/"), uuid.uuid4().hex)
    rows.orderBy(*order).select(line).write.option("lineSep", "\n").text(draft + "/parts")
    path = hadoop.fs.Path
    files = path(draft).getFileSystem(conf)
    parts = sorted(s.getPath().toString() for s in files.listStatus(path(draft + "/parts")) if s.getPath().getName().startswith("part-"))
    whole, target = path(draft + "/whole"), path("{}/{}".format(folder.rstrip("/"), name))
    out = files.create(whole, False)
    try:
        if header is not None:
            out.write(bytearray((header + "\n").encode("utf-8")))
        for part in parts:  # copied as bytes, a buffer at a time
            source = files.open(path(part))
            try:
                hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    rename = spark.sparkContext._gateway.new_array(getattr(hadoop.fs, "Options$Rename"), 1)
    rename[0] = getattr(hadoop.fs, "Options$Rename").OVERWRITE
    hadoop.fs.FileContext.getFileContext(path(draft).toUri(), conf).rename(whole, target, rename)
    files.delete(path(draft), True)
    return target.toString()
