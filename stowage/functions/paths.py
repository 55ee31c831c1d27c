"""Storage URI expressions.

Paths are opaque text: nothing here trims, folds case or parses as CSV.
Only ``substring_index``/``substring``-style functions are used, so blanks,
commas, quotes, '%' and non-ASCII text pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = "gs://"

# Basenames the cleanup treats as workflow logs, besides any path that ends
# in "log" (case-sensitive, so "catalog" is a log and "RUN.LOG" is not).
LOG_BASENAMES = [
    "stderr",
    "stdout",
    "script",
    "memory_retry_rc",
    "rc",
    "output",
    "gcs_delocalization.sh",
    "gcs_localization.sh",
    "gcs_transfer.sh",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_storage_uri(c) -> Column:
    """True when the text starts with exactly ``gs://`` (no trimming)."""
    return _col(c).startswith(SCHEME)


def basename(c) -> Column:
    """Text after the last '/', empty for folder placeholders."""
    return F.substring_index(_col(c), "/", -1)


def file_type(c) -> Column:
    """Text after the basename's last '.', or the whole basename."""
    return F.substring_index(basename(c), ".", -1)


def is_kept_type(c, keep) -> Column:
    """The file type is one of ``keep`` (case-sensitive, entries without dots)."""
    keep = list(keep)
    return file_type(c).isin(keep) if keep else F.lit(False)


def is_log(c) -> Column:
    """Path ends in 'log' or its basename is a known workflow log file."""
    c = _col(c)
    return c.endswith("log") | basename(c).isin(LOG_BASENAMES)


def strip_scheme(c) -> Column:
    """Remove every ``gs://`` so buckets may be given either way."""
    return F.replace(_col(c), F.lit(SCHEME), F.lit(""))


def uri_bucket(c) -> Column:
    """Bucket of a storage URI: text between ``gs://`` and the next '/'."""
    c = _col(c)
    return F.when(is_storage_uri(c),
                  F.substring_index(F.substring(c, len(SCHEME) + 1, 1 << 30), "/", 1))


def uri_rel(c) -> Column:
    """Text after ``gs://<bucket>/``; NULL when there is no '/' after the bucket."""
    c = _col(c)
    rest = F.substring(c, len(SCHEME) + 1, 1 << 30)
    slash = F.instr(rest, "/")
    return F.when(is_storage_uri(c) & (slash > 0), F.substring(rest, slash + 1, 1 << 30))


def folders_of(c) -> Column:
    """Every beginning of a path that ends in '/', outermost (``gs://<bucket>/``) first."""
    parts = F.split(F.substring(_col(c), len(SCHEME) + 1, 1 << 30), "/")
    depths = F.slice(F.sequence(F.lit(0), F.size(parts) - 1), F.lit(2), F.size(parts))
    return F.transform(depths, lambda n: F.concat(
        F.lit(SCHEME), F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))


def under_root(path, bucket) -> Column:
    """True when ``path`` lies below ``gs://<bucket>/``."""
    return _col(path).startswith(F.concat(F.lit(SCHEME), _col(bucket), F.lit("/")))


def below_root(path, bucket) -> Column:
    """The part of ``path`` after ``gs://<bucket>/`` (assumes ``under_root``)."""
    return F.substring(_col(path), F.length(_col(bucket)) + len(SCHEME) + 2, 1 << 30)


def copy_log_name(source, destination, restore: bool = False) -> Column:
    """Name of the copy log for moving ``source`` to ``destination``.

    Both are stripped of ``gs://``.  A copy is logged as
    ``{source}-to-{destination}`` with its first '/' turned into '.', a restore
    as ``{destination}-from-{source}``; both end in ``.gsutil_copy_log.csv``.
    """
    src, dst = strip_scheme(source), strip_scheme(destination)
    if restore:
        stem = F.concat(dst, F.lit("-from-"), src)
    else:
        stem = F.regexp_replace(F.concat(src, F.lit("-to-"), dst), r"^([^/]*)/", "$1.")
    return F.concat(stem, F.lit(".gsutil_copy_log.csv"))
