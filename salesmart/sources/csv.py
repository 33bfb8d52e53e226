"""Landing headed retail CSV files as text rows in file order.

A table's input is one CSV file or a folder of CSV part files, read in name
order.  Each file has its own header, whose names are matched to the table's
columns by their snake_case spelling, so files may differ in the order and
choice of their columns.  Cells stay text exactly as written (no trimming, no
typing); empty cells and NA tokens become NULL.  A line with more fields than
its file's header fails the job instead of being silently cut.
"""

from __future__ import annotations

import csv
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import match_headers, na_to_null

log = logging.getLogger(__name__)

_RECORD = "_malformed_record"
_ROW = "_row_in_split"
HEADERS_AT_ONCE = 32


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV files of `path` (a file, or a folder of part files) in name order."""
    p, fs = _hadoop_path(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        return [str(fs.getFileStatus(p).getPath().toString())]
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and status.getLen() > 0:
            names.append(str(status.getPath().toString()))
    return sorted(names)


def first_record(spark: SparkSession, file: str) -> list[str]:
    """Fields of a file's first line that is not blank; no fields if there is none."""
    p, fs = _hadoop_path(spark, file)
    jvm, stream = spark.sparkContext._jvm, fs.open(p)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        lines = iter(jvm.java.io.BufferedReader(text).readLine, None)
        first = next((line for line in lines if line.removeprefix("\ufeff").strip()), "").removeprefix("\ufeff")  # byte order mark
        while first.count('"') % 2 and (more := next(lines, None)) is not None:  # a line break within a name
            first += f"\n{more}"
    finally:
        stream.close()
    return next(csv.reader([first]), [])


def read_headers(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """The header of each file.  Only the first lines are read, of many files at once, and no Spark job runs."""
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        return list(pool.map(lambda file: first_record(spark, file), files))


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: list[str],
    multi_line: bool = True,
) -> DataFrame:
    """Rows of headed CSV files as (`file_row`, *columns) text, NA tokens as NULL.

    `file_row` is the 1-based line position over all files in name order; blank
    lines do not count.  Each target column takes the rightmost header of the
    row's file that normalises to it; columns without a header are NULL; other
    headers are ignored, and so is a file without any known header.  All files
    are read in one scan.  `multi_line=True` honours quoted line breaks but
    reads each file in one task; with `False` large files split across tasks.
    """
    files = csv_files(spark, path)
    headers = read_headers(spark, files)
    known = [(n, file, len(header), match_headers(header, columns)) for n, (file, header) in enumerate(zip(files, headers, strict=True))]
    known = [(n, file, width, [at.get(c, -1) for c in columns]) for n, file, width, at in known if at]
    if not known:
        schema = T.StructType([T.StructField("file_row", T.LongType(), False)] +
                              [T.StructField(c, T.StringType(), True) for c in columns])
        return spark.createDataFrame([], schema)

    cells = [f"_c{i}" for i in range(max(width for _, _, width, _ in known))]
    fields = [T.StructField(c, T.StringType(), True) for c in [*cells, _RECORD]]
    raw = (
        spark.read.schema(T.StructType(fields))
        .option("header", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _RECORD)
        .option("columnPruning", False)
        .option("encoding", "UTF-8")
        .csv([file for _, file, _, _ in known])
    )
    # Spark keeps the text of records that have fewer or more fields than the widest header.
    commas = F.length(F.regexp_replace(F.regexp_replace(_RECORD, '"(?:[^"]|"")*"', ""), "[^,]", ""))
    only_space = lambda c: F.coalesce(F.col(c), F.lit("")).rlike("^\ufeff?\\s*$")
    blank = F.col(_RECORD).isNotNull() & only_space(_RECORD) & only_space("_c0")
    # Stamp the scan order of what is left before anything else: file, split, row within split.
    stamped = raw.select(
        F.array(*cells).alias("_cells"),
        F.coalesce(commas + 1, F.lit(len(cells))).alias("_fields"),
        blank.alias("_blank"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    ).where(~F.col("_blank")).withColumn(_ROW, F.monotonically_increasing_id())

    as_scanned = [(n, _hadoop_path(spark, file)[0].toUri().toString(), width, at) for n, file, width, at in known]
    layouts = spark.createDataFrame(as_scanned, "_number int, _file string, _width int, _places array<int>")
    splits = stamped.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_first")).join(layouts, "_file", "left")
    splits = splits.withColumn("_width", F.coalesce("_width", F.raise_error(F.concat(F.lit("no header is known for "), "_file")).cast("int")))
    has_header = F.col("_block") == F.min("_block").over(Window.partitionBy("_file"))
    splits = splits.withColumn("_header", has_header.cast("int"))  # the first row that is left in a file
    order = Window.orderBy("_number", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum(F.col("_n") - F.col("_header")).over(order), F.lit(0)))
    # One row per file split: bounded by input bytes / split size, safe to broadcast.
    offsets = offsets.select("_file", "_block", "_first", "_header", "_offset", "_width", "_places")
    positioned = stamped.join(F.broadcast(offsets), ["_file", "_block"])
    rank = F.col(_ROW) - F.col("_first") - F.col("_header")
    checked = positioned.where(rank >= 0).where(
        F.when(
            F.col("_fields") > F.col("_width"),
            F.raise_error(F.concat_ws(" ", F.lit("CSV line has more fields than its header in"), "_file", F.lit("after cell"), F.col("_cells")[0])),
        ).otherwise(F.lit(True))
    )
    texts = [na_to_null(F.get("_cells", F.col("_places")[k])).alias(c) for k, c in enumerate(columns)]
    return checked.select((F.col("_offset") + rank + 1).alias("file_row"), *texts)


def conform_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The table's own columns from a CSV file, in table order; absent ones NULL."""
    return scan_csv(spark, path, columns).drop("file_row")


def run_timestamp() -> datetime:
    """One load instant for a whole run."""
    return datetime.now(timezone.utc)


def with_lineage(rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Load order (the file position, so sorting by it gives file order) and the run's load time."""
    return rows.withColumn("load_order", F.col("file_row").cast("bigint")).withColumn(
        "loaded_at", F.lit(loaded_at).cast("timestamp")
    )


def land_table(spark: SparkSession, path: str, columns: list[str], loaded_at: datetime, multi_line: bool = True) -> DataFrame:
    """A bronze table from one CSV input: `id` (load order), the text columns, `loaded_at`."""
    rows = with_lineage(scan_csv(spark, path, columns, multi_line), loaded_at)
    return rows.select(F.col("load_order").alias("id"), *[F.col(f"`{c}`") for c in columns], "loaded_at")
