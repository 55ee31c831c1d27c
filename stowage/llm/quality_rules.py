"""A quality classifier made of readable rules over text statistics.

Small regression trees, each fitted to what the ones before left unexplained, propose
rules: every path from a root is a conjunction such as ``repeats > 0.2 and symbols <=
0.01``.  A lasso-penalised logistic regression gives the rules weights and drops most of
them.  What is left compiles into one Spark column expression, so scoring whole texts
stays inside Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.training_rows import held_out, sample_texts

ACCEPT = 0.3
Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    n_words = F.size(words)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(n_words, F.lit(1))), lambda a, b: a == b)
    return {
        "chars": F.length(text).cast("double"),
        "word_chars": F.length(text) / n_words,
        "symbols": F.regexp_count(text, F.lit(r"[|!%#*&@$^~_=<>{}\[\]\\]")) / chars,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / chars,
        "lines": F.regexp_count(text, F.lit("\n")) / chars,
        "distinct": F.size(F.array_distinct(words)) / F.sqrt(n_words.cast("double")),
        "repeats": F.size(F.filter(pairs, lambda same: F.coalesce(same, F.lit(False)))) / n_words,
    }


def statistics_struct(text: Column) -> Column:
    return F.struct(*[value.cast("double").alias(name) for name, value in text_statistics(text).items()])


@dataclass
class RuleModel:
    """Weighted rules; a rule holds where all its conditions do."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def column(self, statistics: Column) -> Column:
        """The score, 0 to 1, as a column expression over a statistics struct."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            holds = F.lit(True)
            for name, side, limit in conditions:
                value = statistics[name]
                holds = holds & (value > limit if side == ">" else value <= limit)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _simplify(path: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """Keep only the tightest of several conditions on one side of one statistic."""
    tightest: dict[tuple[str, str], float] = {}
    for name, side, limit in path:
        known = tightest.get((name, side), limit)
        tightest[name, side] = max(known, limit) if side == ">" else min(known, limit)
    return tuple(sorted((*key, limit) for key, limit in tightest.items()))


def _matrix(data: pd.DataFrame, rules: list[tuple[Condition, ...]]) -> np.ndarray:
    held = np.ones((len(data), len(rules)), bool)
    for k, conditions in enumerate(rules):
        for name, side, limit in conditions:
            held[:, k] &= data[name] > limit if side == ">" else data[name] <= limit
    return held.astype(float)


def _grow(data: pd.DataFrame, target: np.ndarray, rows: np.ndarray, path: tuple[Condition, ...],
          depth: int, leaves: list) -> None:
    """Split rows where it lowers the squared error most; collect (path, rows) of every node."""
    if path:
        leaves.append((path, rows, len(path) == depth))
    best = (1e-9, None)
    if len(path) < depth and len(rows) >= 40:
        for name in data.columns:
            values = data[name].to_numpy()[rows]
            for limit in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 19))):
                right = values > limit
                n = right.sum()
                if 20 <= n <= len(rows) - 20:
                    a, b = target[rows][right].mean(), target[rows][~right].mean()
                    best = max(best, ((a - b) ** 2 * n * (len(rows) - n) / len(rows), (name, float(limit))))
    if best[1] is None:
        if path:
            leaves[-1] = (*leaves[-1][:2], True)
        return
    name, limit = best[1]
    right = data[name].to_numpy()[rows] > limit
    _grow(data, target, rows[right], (*path, (name, ">", limit)), depth, leaves)
    _grow(data, target, rows[~right], (*path, (name, "<=", limit)), depth, leaves)


def _lasso(held: np.ndarray, label: np.ndarray, penalty: float, steps: int = 3000) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    rows = np.hstack([np.ones((len(held), 1)), held])
    rate = 4 * len(rows) / max(np.linalg.norm(rows, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(rows.shape[1])
    momentum = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - label
        moved = ahead - rate * (rows.T @ error) / len(rows)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return float(weights[0]), weights[1:]


def fit_rules(statistics: pd.DataFrame, label: np.ndarray, trees: int = 12, depth: int = 3,
              penalty: float = 0.001) -> RuleModel:
    """Fit an ensemble to statistics and 0/1 labels.  Without both labels: their share."""
    label = np.asarray(label, float)
    if len(label) == 0 or label.min() == label.max():
        share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
        return RuleModel(float(np.log(share / (1 - share))), [])
    score = np.full(len(label), np.log(label.mean() / (1 - label.mean())))
    rules: dict[tuple[Condition, ...], None] = {}
    rng = np.random.default_rng(11)
    for _ in range(trees):
        left = label - 1 / (1 + np.exp(-score))
        leaves: list = []
        sample = np.sort(rng.choice(len(label), max(1, len(label) * 2 // 3), replace=False))
        _grow(statistics, left, sample, (), depth, leaves)
        for path, rows, last in leaves:
            rules[_simplify(path)] = None
            if last:
                score += 2 * left[rows].mean() * _matrix(statistics, [path])[:, 0]
    paths = list(rules)
    intercept, weights = _lasso(_matrix(statistics, paths), label, penalty)
    return RuleModel(intercept, [(float(w), p) for w, p in zip(weights, paths, strict=True) if abs(w) > 1e-3])


def fit_quality_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> RuleModel:
    """Learn ``quality`` from at most ``sample_rows`` labelled documents that are not held out."""
    statistics = F.inline(F.array(statistics_struct(F.col("text"))))
    sample = sample_texts(documents, labels, "quality", sample_rows, statistics)
    return fit_rules(sample[list(text_statistics(F.col("text")))], sample["label"].to_numpy())


def score_quality(documents: DataFrame, model: RuleModel, into: str = "quality") -> DataFrame:
    """Add ``into``, 0 to 1, from ``text`` alone; null and empty texts are scored as empty."""
    return documents.withColumn(into, model.column(statistics_struct(F.col("text"))))


def _model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> RuleModel:
    return fit_quality_rules(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from 0.3)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, _model(spark, documents, tables_dir), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: drop the documents that score below ``ACCEPT``."""
    quality = _model(spark, documents, tables_dir).column(statistics_struct(F.col("text")))
    return documents.where(quality >= ACCEPT)
