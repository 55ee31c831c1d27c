"""Path expressions against plain-Python definitions on generated text.

The generated paths are made up for the test and mix blanks, commas, quotes,
dots, slashes, non-ASCII and line breaks.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowage.functions import paths as P

ALPHABET = st.sampled_from(list("ab./,\" %é\n_-") + ["gs://", "log", "rc", "stderr"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)


def basename(p):
    return p.rsplit("/", 1)[-1]


def file_type(p):
    return basename(p).rsplit(".", 1)[-1]


def is_log(p):
    return p.endswith("log") or basename(p) in P.LOG_BASENAMES


def uri_bucket(p):
    if not p.startswith("gs://"):
        return None
    return p[5:].split("/", 1)[0]


def uri_rel(p):
    if not p.startswith("gs://") or "/" not in p[5:]:
        return None
    return p[5:].split("/", 1)[1]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_path_functions_match_python(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = df.select("path", P.basename("path").alias("b"), P.file_type("path").alias("t"),
                     P.is_log("path").alias("l"), P.uri_bucket("path").alias("u"),
                     P.uri_rel("path").alias("r"), P.strip_scheme("path").alias("s"),
                     P.is_kept_type("path", ["bam", "ipynb"]).alias("k")).collect()
    for r in rows:
        p = r.path
        assert (r.b, r.t, r.l, r.u, r.r, r.s) == (basename(p), file_type(p), is_log(p),
                                                   uri_bucket(p), uri_rel(p),
                                                   p.replace("gs://", ""))
        assert r.k == (file_type(p) in ("bam", "ipynb"))


def test_copy_log_names(spark):
    df = spark.createDataFrame([("gs://src", "gs://dst/sub"), ("src", "dst")],
                               "s string, d string")
    got = [r[0] for r in df.select(P.copy_log_name(F.col("s"), F.col("d"))).collect()]
    assert got == ["src-to-dst.sub.gsutil_copy_log.csv", "src-to-dst.gsutil_copy_log.csv"]
    back = [r[0] for r in df.select(P.copy_log_name(F.col("s"), F.col("d"), restore=True))
            .collect()]
    assert back == ["dst/sub-from-src.gsutil_copy_log.csv", "dst-from-src.gsutil_copy_log.csv"]
