"""Copy-log CSV files as written by the copy tool.

Each log is one CSV file with a header; the log is named by its file.  Only
the fields the jobs use are read, and they are picked by header name, never
by position.  Quoted fields may hold commas, quotes and line breaks.  An
unquoted empty field is NULL, a quoted empty field ``""`` is an empty string.
Rows whose sizes are not integers or whose times can't be read go to a
quarantine table instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.sources.headers import read_by_header

# Header names in a copy log, and the column each becomes.
HEADER_COLUMNS = {
    "Source": "source",
    "Destination": "destination",
    "Start": "start_time",
    "End": "end_time",
    "Md5": "md5",
    "UploadId": "upload_id",
    "Source Size": "source_size",
    "Bytes Transferred": "bytes_transferred",
    "Result": "result",
    "Description": "description",
}
SIZE_COLUMNS = ["source_size", "bytes_transferred"]
TIME_COLUMNS = ["start_time", "end_time"]
COLUMNS = ["log_name", *HEADER_COLUMNS.values()]

# Marks "no value" inside the reader; never present in real logs, so only
# unquoted empty fields become NULL while "" stays an empty string.
_NO_VALUE = "\u0000"


def read_copy_log_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, named by header, plus ``log_name`` from the file name."""
    raw = read_by_header(spark, path, multiLine=True, quote='"', escape='"', nullValue=_NO_VALUE)
    missing = [h for h in HEADER_COLUMNS if h not in raw.columns]
    if missing:
        raise ValueError(f"copy log header lacks {missing}")
    return raw.select(F.col("file_name").alias("log_name"),
                      *[F.col(f"`{h}`").alias(c) for h, c in HEADER_COLUMNS.items()])


def read_copy_logs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed copy-log rows, and as text the rows with a size or time that can't be read."""
    text = read_copy_log_text(spark, path)
    kinds = dict.fromkeys(SIZE_COLUMNS, "bigint") | dict.fromkeys(TIME_COLUMNS, "timestamp")
    # Unquoted empty fields are null and quoted ones "", which is no size or time either.
    typed = {c: F.nullif(F.trim(c), F.lit("")).try_cast(kind) for c, kind in kinds.items()}
    bad = F.lit(False)
    for c, value in typed.items():
        bad = bad | (F.coalesce(F.trim(c), F.lit("")) != "") & value.isNull()
    return text.where(~bad).withColumns(typed).select(*COLUMNS), text.where(bad).select(*COLUMNS)


def ingest_copy_logs(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write copy logs to ``copy_log/`` and unreadable rows to ``quarantine/`` below ``out_dir``.

    Returns the written copy log.
    """
    good, bad = read_copy_logs(spark, path)
    good.write.parquet(f"{out_dir}/copy_log")
    bad.write.parquet(f"{out_dir}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out_dir}/copy_log")
