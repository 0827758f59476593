"""The landing folder: reading match files, naming them, accepting or rejecting.

A landing folder holds one JSON match document per file, named
``<match_id>.json``.  Every function here takes a *files* DataFrame with
columns ``path`` (relative to the folder), ``body`` (UTF-8 text) and
``modified_at``; :func:`read_landing_folder` builds it from a real folder,
and a table of the same shape can stand in for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.functions.json_text import with_match_id

BAD_NAME = "bad_name"
BAD_BODY = "bad_body"
BYTE_ORDER_MARK = "﻿"


class NoMatchFilesError(RuntimeError):
    """The landing folder holds no ``.json`` file to ingest."""


def _last_part(path: str) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ``*.json`` files directly in ``folder`` as (path, body, size_bytes, modified_at).

    The glob is case-sensitive and does not descend into sub-folders.
    Spark's file sources list zero-byte files but give no row for them, so
    those are added with an empty body, to be read and rejected like any other.
    """
    folder = folder.rstrip("/")
    files = spark.read.format("binaryFile").load(f"{folder}/*.json")
    read = files.select(
        _last_part("path").alias("path"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    listed = hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    names = spark.createDataFrame([(listed,)], "uris string").select(F.explode(F.split("uris", "\n")).alias("uri"))
    # The listing encodes names as URIs do, where a plus sign stands for itself.
    names = names.select(F.url_decode(F.replace(_last_part("uri"), F.lit("+"), F.lit("%2B"))).alias("path"))
    fs = hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = [
        (name, fs.getFileStatus(hadoop.fs.Path(f"{folder}/{name}")).getModificationTime())
        for (name,) in names.join(read.select("path"), "path", "left_anti").collect()
    ]
    if not empty:
        return read
    blanks = spark.createDataFrame(empty, "path string, millis long").select(
        "path",
        F.lit("").alias("body"),
        F.lit(0).cast("long").alias("size_bytes"),
        F.timestamp_millis("millis").alias("modified_at"),
    )
    return read.unionByName(blanks)


def readable(files: DataFrame) -> DataFrame:
    """Files the ingest reads: no '/' in the path and a case-sensitive '.json' end."""
    return files.filter(~F.col("path").contains("/") & F.col("path").endswith(".json"))


def require_files(files: DataFrame) -> None:
    """Raise :class:`NoMatchFilesError` when ``files`` is empty (reads one row)."""
    if files.isEmpty():
        raise NoMatchFilesError("the landing folder has no .json match file")


def read_match_files(files: DataFrame) -> DataFrame:
    """The files the ingest reads: path, size in UTF-8 bytes, modification time.

    Fails when no file is read.  Nothing is parsed here.
    """
    read = readable(files)
    require_files(read)
    return read.select("path", F.octet_length("body").cast("long").alias("size_bytes"), "modified_at")


def _stem() -> F.Column:
    return F.expr("substring(path, 1, char_length(path) - 5)")


def assign_match_ids(files: DataFrame) -> DataFrame:
    """path, stem and match_id: the stem's integer value when it is ASCII digits.

    The file name decides the id; an id written in the body never does.
    """
    stem = _stem()
    digits = stem.rlike("^[0-9]+$")
    return readable(files).select(
        "path", stem.alias("stem"), F.when(digits, stem.try_cast("long")).alias("match_id")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Every read file with its size, match_id, the stored form of its document, and a reason.

    ``reason`` is NULL for an accepted file, ``'bad_name'`` when the stem is
    not ASCII digits, else ``'bad_body'`` when the body is not one JSON object
    (empty, truncated, an array or scalar, or starting with a byte-order
    mark).  ``doc`` is the accepted document as compact JSON text with its
    top-level match_id set to the id.  Cheap Spark checks run first, so the
    JSON helper only sees candidates.
    """
    stem = _stem()
    digits = stem.rlike("^[0-9]+$")
    named = readable(files).select(
        "path",
        "modified_at",
        "body",
        F.octet_length("body").alias("size_bytes"),
        F.when(digits, stem.try_cast("long")).alias("match_id"),
    )
    # A body that is not valid UTF-8 was read as NULL.
    looks_like_object = F.coalesce(
        ~F.col("body").startswith(BYTE_ORDER_MARK) & F.json_object_keys("body").isNotNull(), F.lit(False)
    )
    candidates = named.filter(F.col("match_id").isNotNull() & looks_like_object)
    parsed = candidates.select(
        "path", "modified_at", "size_bytes", "match_id", with_match_id(F.col("body"), "match_id").alias("doc")
    ).select(
        "path", "modified_at", "size_bytes", "match_id", "doc",
        F.when(F.col("doc").isNull(), F.lit(BAD_BODY)).alias("reason"),
    )
    others = named.filter(~(F.col("match_id").isNotNull() & looks_like_object)).select(
        "path",
        "modified_at",
        "size_bytes",
        "match_id",
        F.lit(None).cast("string").alias("doc"),
        F.when(F.col("match_id").isNull(), F.lit(BAD_NAME)).otherwise(F.lit(BAD_BODY)).alias("reason"),
    )
    return parsed.unionByName(others)


def ingest_rejects(files: DataFrame) -> DataFrame:
    """Read files the ingest skips, with the reason ('bad_name' or 'bad_body')."""
    return classify_files(files).filter(F.col("reason").isNotNull()).select("path", "reason")


def accepted_files(classified: DataFrame) -> DataFrame:
    """Accepted files (match_id, path, modified_at, doc) of :func:`classify_files`."""
    return classified.filter(F.col("reason").isNull()).select("match_id", "path", "modified_at", "doc")


def winning_files(accepted: DataFrame) -> DataFrame:
    """One file per id: the latest ``modified_at``, ties to the greater path.

    A struct maximum is an ordinary aggregate, so it combines map-side and an
    id claimed by many files never gathers them in one task.
    """
    best = accepted.groupBy("match_id").agg(
        F.max(F.struct("modified_at", "path", "doc")).alias("w")
    )
    return best.select("match_id", "w.path", "w.modified_at", "w.doc")


def ingest_id_conflicts(files: DataFrame) -> DataFrame:
    """Ids claimed by two or more accepted files, one row per such file,
    flagging the file the ingest keeps."""
    accepted = accepted_files(classify_files(files)).select("match_id", "path", "modified_at")
    per_id = accepted.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.max(F.struct("modified_at", "path")).alias("best"),
    ).filter(F.col("claims") > 1)
    return accepted.join(per_id, "match_id").select(
        "match_id",
        "path",
        "modified_at",
        (F.col("path") == F.col("best.path")).alias("winner"),
    )
