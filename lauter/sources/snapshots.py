"""Dated JSON snapshots, either landed by extraction as JSON Lines or delivered as array files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    inline,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_validate_utf8,
    url_decode,
)

from lauter.sources.tables import Table

_RECORDS_FIELD = ',"records":'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_PATHS_PER_TASK = 4096


class Snapshots:
    """UTF-8 JSON Lines partitioned by run date, with one line per API page:

        {"feed_id":7,"page":2,"records_before":200,"records":[{...},{...}]}

    `records` is the raw response body with line breaks removed, so all fields and values are
    preserved verbatim. Unlike one array per feed, lines can be written and read in parallel.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, file_format="text")

    def write(self, pages: DataFrame, run_dates: Sequence[date]) -> None:
        """Overwrite the snapshots for these dates. A failed write leaves existing ones intact."""
        header = format_string(
            '{"feed_id":%s,"page":%s,"records_before":%s',
            "feed_id",
            "page",
            "records_before",
        )
        # Valid JSON only has line breaks between tokens, so they are safe to remove.
        body = replace(replace("body", lit("\n")), lit("\r"))
        line = concat(header, lit(_RECORDS_FIELD), body, lit("}"))
        lines_df = pages.select(line.alias("value"), "run_date")
        self.table.replace_partitions(lines_df, "run_date", run_dates)

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read pages for one or all dates, with each array in `content`. Raise on a missing date."""
        header = substring_index("value", _RECORDS_FIELD, 1)
        start = length(header) + len(_RECORDS_FIELD) + 1
        metadata = from_json(
            concat(header, lit("}")), "feed_id bigint, page int, records_before bigint"
        )
        content = substr("value", start, length("value") - start).alias("content")
        lines_df = (
            self.table.read_partition(run_date) if run_date else self.table.read()
        )
        return with_feed_file_path(
            lines_df.select("run_date", inline(array(metadata)), content)
        )


def with_feed_file_path(pages: DataFrame) -> DataFrame:
    """Add a `file_path` shared by a feed's pages, so a load accepts or rejects them together."""
    return pages.withColumn("file_path", concat_ws("/feed-", "run_date", "feed_id"))


def read_array_files(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read the `.json` files in a directory or glob as `FILE_SCHEMA` rows. Raise on a missing path.

    `feed_id` is the file name's numeric suffix, or 0 if there is none. Each array is parsed by a
    single task, which suits files of up to a few hundred megabytes.
    """
    binary_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(path)
    )
    contents_df = binary_df.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("written_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
    # The scan skips zero-byte files, which must be reported like any other malformed file.
    paths_df = _get_scanned_file_paths(binary_df).filter(
        col("file_path").rlike(r"/[^/._][^/]*\.json$")
    )
    # The shuffle also packs small files into tasks by actual size. A hash join avoids sorting text.
    files_df = contents_df.join(paths_df.hint("shuffle_hash"), "file_path", "full")
    feed_id = regexp_extract("file_path", r"([0-9]+)\.json$", 1).try_cast("long")
    return files_df.select(
        "file_path",
        lit(run_date).alias("run_date"),
        coalesce(feed_id, lit(0)).alias("feed_id"),
        "written_at",
        coalesce(ltrim("content", lit(_BYTE_ORDER_MARK)), lit("")).alias("content"),
    )


def _get_scanned_file_paths(scan_df: DataFrame) -> DataFrame:
    """Return the `file_path` of every input file, including empty ones, as a distributed DataFrame.

    Reuses the scan's file listing and keeps the paths out of both Python and the query plan.
    """
    spark = scan_df.sparkSession
    scala_paths = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        scan_df._jdf.inputFiles()
    )
    java_paths = (
        getattr(spark._jvm, "scala.jdk.CollectionConverters")
        .SeqHasAsJava(scala_paths)
        .asJava()
    )
    paths_rdd = spark._jsc.parallelize(
        java_paths, len(java_paths) // _PATHS_PER_TASK + 1
    ).rdd()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder), spark
    )
    # Normalize listed URIs (`file:///a%20b+c`) to the scan's path format (`file:/a b+c`).
    uri = regexp_replace("value", "^([^/]+:)///", "$1/")
    return uris_df.select(
        url_decode(replace(uri, lit("+"), lit("%2B"))).alias("file_path")
    )
