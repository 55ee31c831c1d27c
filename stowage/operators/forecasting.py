"""Estimates for missing or future figures: object sizes and storage growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import paths as P
from stowage.functions import times as T

WS = ["namespace", "workspace_name"]


def workflow_name(path) -> F.Column:
    """The workflow of a submission output path, else NULL.

    Outputs are laid out as ``submissions/<submission id>/<workflow>/...``.
    """
    c = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(c, r"/submissions/[^/]+/([^/]+)/", 1), F.lit(""))


def size_features(ws_objects: DataFrame) -> DataFrame:
    """Distinct workspace objects with the features used to predict sizes."""
    return ws_objects.select(*WS, "path", "size_bytes",
                             P.file_type("path").alias("file_type"),
                             workflow_name("path").alias("workflow"))


# Levels from most to least specific; each gives a typical size, the median
# known size of its group.  A few files hold most bytes, so medians add up to
# a small part of the true total; means per file type give the expected sizes.
MEAN_SUPPORT = 30
IMPUTATION_LEVELS = [
    ("workspace_workflow_type", [*WS, "workflow", "file_type"]),
    ("workspace_type", [*WS, "file_type"]),
    ("workflow_type", ["workflow", "file_type"]),
    ("type", ["file_type"]),
    ("workspace", WS),
    ("all", []),
]


def fit_size_medians(features: DataFrame, min_support: int = 3,
                     accuracy: int = 1000) -> dict[str, DataFrame]:
    """Median known size and support per group, for every keyed level.

    Groups with fewer than ``min_support`` known sizes are dropped so a level
    only predicts from evidence.  Medians are approximate quantile sketches,
    merged partially before each shuffle.
    """
    known = features.where(F.col("size_bytes").isNotNull())
    models = {}
    for name, keys in IMPUTATION_LEVELS:
        if not keys:
            continue
        m = known.groupBy(*keys).agg(
            F.percentile_approx("size_bytes", 0.5, accuracy).alias(f"_m_{name}"),
            F.count(F.lit(1)).alias(f"_n_{name}"))
        models[name] = m.where(F.col(f"_n_{name}") >= min_support)
    expected = known.groupBy("file_type").agg(F.avg("size_bytes").alias("_mean"), F.count("*").alias("_known"))
    models["mean"] = expected.where(F.col("_known") >= MEAN_SUPPORT).drop("_known")
    models["mean_all"] = known.agg(F.avg("size_bytes").alias("_mean_all"))
    # The catch-all median is one number, attached as a scalar subquery.
    models["all"] = known.select(F.when(
        F.count(F.lit(1)) >= min_support,
        F.percentile_approx("size_bytes", 0.5, accuracy)).alias("_m_all"))
    return models


def predict_sizes(targets: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """Sizes for each target row.

    ``predicted_size_bytes`` is the expected size, to be summed; ``typical_size_bytes`` is
    the median of the most specific level that has one, named by ``basis``.
    """
    out = targets.join(models["mean"], "file_type", "left")
    for name, keys in IMPUTATION_LEVELS:
        if keys:
            out = out.join(models[name], keys, "left")
        else:
            out = out.withColumn(f"_m_{name}", models[name].scalar())
    pred = F.coalesce(*[F.col(f"_m_{name}") for name, _ in IMPUTATION_LEVELS])
    basis = F.coalesce(*[F.when(F.col(f"_m_{name}").isNotNull(), F.lit(name))
                         for name, _ in IMPUTATION_LEVELS])
    mean = F.coalesce(F.col("_mean"), models["mean_all"].scalar())
    return out.select(*targets.columns, mean.cast("bigint").alias("predicted_size_bytes"),
                      pred.cast("bigint").alias("typical_size_bytes"), basis.alias("basis"))


def impute_sizes(ws_objects: DataFrame) -> DataFrame:
    """Predicted sizes for the listed objects whose size is unknown."""
    features = size_features(ws_objects)
    models = fit_size_medians(features)
    targets = features.where(F.col("size_bytes").isNull()).drop("size_bytes")
    return predict_sizes(targets, models).select(*WS, "path", "file_type", "workflow",
                                                 "predicted_size_bytes", "typical_size_bytes",
                                                 "basis")


def growth_forecast(ws_objects: DataFrame, usage: DataFrame, snapshot: str,
                    months_ahead: int = 6, history_months: int = 24) -> DataFrame:
    """Forecast each workspace's stored bytes ``months_ahead`` after ``snapshot``.

    Growth is the median of the bytes that the ``history_months`` full calendar months
    before the snapshot added, by object creation times; months without new objects count
    as 0.  A few huge uploads make up most growth and don't recur, so a trend line would
    overshoot.  The growth is added to the reported usage, or to the listed bytes where
    usage is unknown.  Workspaces with reported usage but no listed object of known size
    are forecast to stay as they are.  Only one row per workspace and month is grouped.
    """
    month = T.utc_month_index("time_created") - T.utc_month_index(T.utc_instant(snapshot))
    monthly = (ws_objects.where(F.col("size_bytes").isNotNull()).withColumn("m", F.least(month, F.lit(0)))
               .groupBy(*WS, "m").agg(F.sum("size_bytes").cast("double").alias("added")))
    recent = F.when(F.col("m").between(-history_months, -1), F.col("added"))
    listed = monthly.groupBy(*WS).agg(F.sum("added").alias("listed_bytes"), F.collect_list(recent).alias("recent"))
    reported = usage.select(*WS, "usage_bytes").distinct()
    months = F.coalesce("recent", F.array().cast("array<double>"))
    every = F.array_sort(F.concat(months, F.array_repeat(F.lit(0.0), history_months - F.size(months))))
    middle = [F.get(every, F.lit(k)) for k in ((history_months - 1) // 2, history_months // 2)]
    current = F.coalesce(F.col("usage_bytes"), F.col("listed_bytes")).cast("double")
    return (listed.join(reported, WS, "full")
            .select(*WS, current.cast("bigint").alias("current_bytes"),
                    ((middle[0] + middle[1]) / 2).alias("monthly_growth_bytes"),
                    F.lit(history_months).alias("n_months"))
            .withColumn("forecast_bytes", (F.col("current_bytes") + months_ahead * F.col("monthly_growth_bytes"))
                        .cast("bigint")))
