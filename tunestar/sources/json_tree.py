"""JSON-lines source trees: every ``*.json`` file under a root, at any depth.

Each line is read as text together with the file it came from, numbered, and
parsed with a declared schema, so the result has the same shape as the raw
tables: ``src_file``, ``src_line`` and the record's fields.

Line numbers are exact and computed without sending a file to one task. One scan
stores every line with its file, its split and its position in the scan. From
what is stored, running sums over the splits of each file give each split's first
line, and every line adds its position within the split. The files are not read
again, so it does not matter how another scan would cut them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.operators.staging import Stage


def _qualified_path(spark: SparkSession, root: str) -> str:
    """The path part (no scheme or authority) of ``root`` made absolute."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    return str(path.getFileSystem(conf).makeQualified(path).toUri().getPath())


# Scheme and authority of a file URI, as in ``file:``, ``file://`` or ``hdfs://host:port``.
_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_parent(spark: SparkSession, root: str) -> str:
    """The folder that ``src_file`` paths are relative to: the parent of
    ``root``, as a path without scheme, ending in ``/``."""
    base = _qualified_path(spark, root).rstrip("/")
    return base.rsplit("/", 1)[0] + "/"


def with_file_position(text: DataFrame) -> DataFrame:
    """Text lines with the file and split they were read from (``_metadata``)."""
    return text.select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        "value",
    )


def number_lines(text: DataFrame, parent: str) -> DataFrame:
    """Give lines read by a (batch) file scan their file and 1-based line.

    ``text`` has ``__path``, ``__block`` (see :func:`with_file_position`) and
    ``value``, straight from the scan so that its partitions are the scan's
    splits. Columns out: ``src_file`` (relative to ``parent``), ``src_line``,
    ``value``.
    """
    stage = Stage(text.sparkSession, "json-lines")
    text = stage.put(text.select("*", F.monotonically_increasing_id().alias("__pos")), "lines")
    blocks = text.groupBy("__path", "__block").agg(
        F.min("__pos").alias("__first_pos"), F.count("*").alias("__rows")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__first_line", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    lines = text.join(blocks, ["__path", "__block"])
    bare = F.regexp_replace(F.col("__path"), _URI_PREFIX, "")
    rel = F.when(bare.startswith(parent), F.substring(bare, len(parent) + 1, 1 << 30)).otherwise(
        F.col("__path")
    )
    return lines.select(
        rel.alias("src_file"),
        (F.col("__first_line") + F.col("__pos") - F.col("__first_pos") + 1)
        .cast("int")
        .alias("src_line"),
        "value",
    )


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.json`` file under ``root`` with its position.

    Columns: ``src_file`` (path relative to the parent of ``root``, so a tree
    rooted at ``.../song_data`` yields ``song_data/A/B/C/x.json``),
    ``src_line`` (1-based physical line) and ``value`` (the line's text).
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root)
    )
    return number_lines(with_file_position(text), relative_parent(spark, root))


def parse_records(lines: DataFrame, fields: T.StructType) -> DataFrame:
    """Parse numbered non-blank lines with ``fields`` (``FAILFAST``: a
    malformed line or a value that does not fit its type fails the job)."""
    parsed = F.from_json("value", fields, {"mode": "FAILFAST"})
    return (
        lines.where(F.trim("value") != "")
        .select("src_file", "src_line", parsed.alias("r"))
        .select("src_file", "src_line", "r.*")
    )


def count_json_files(spark: SparkSession, root: str) -> int:
    """Number of ``*.json`` files under ``root`` (file listing only)."""
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(root)
    )
    return len(df.inputFiles())


def read_json_records(
    spark: SparkSession, root: str, fields: T.StructType
) -> DataFrame:
    """Parse the non-blank lines under ``root`` with ``fields``.

    A malformed line fails the read (``FAILFAST``), as does a value that does
    not fit its declared type.
    """
    return parse_records(read_json_lines(spark, root), fields)


def read_song_tree(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records from a ``song_data`` tree, in the raw-table shape."""
    return read_json_records(spark, root, schemas.SONG_RECORD_FIELDS)


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Activity events from a ``log_data`` tree, in the raw-table shape."""
    return read_json_records(spark, root, schemas.LOG_EVENT_FIELDS)
