"""Language identification from averaged hashed subword embeddings.

Every run of two to four characters inside a word, word ends included, is hashed
to a row of an embedding table.  A text is the average of its subwords'
embeddings, and a linear softmax over that average gives the languages'
probabilities.  Both are trained by stochastic gradient descent in numpy on a
bounded sample; a temperature fitted on documents kept aside calibrates the
probabilities, and the least certain of those documents set the level below which
a prediction is rejected.

Once trained, embedding and softmax fold into one table of scores per subword, so
reading a text costs a few array look-ups per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.training_rows import hand_over_few, held_out, sample_texts

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 8
PIECE = 250
RESULT = "lang_pred string, score double, rejected boolean"


@cache
def letters() -> np.ndarray:
    """For each Unicode code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def characters(text: str) -> np.ndarray:
    """Lower-cased code points with a 0 for all that is no letter, and at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    return np.where(letters()[codes], codes, 0)


def subwords(codes: np.ndarray) -> np.ndarray:
    """Hashed character runs within words; a run may begin or end at a word's edge."""
    found = []
    letter = codes > 0
    for size in SIZES:
        n = len(codes) - size + 1
        if n < 1:
            continue
        inside = np.ones(n, bool)
        for i in range(1, size - 1):
            inside &= letter[i:n + i]
        if size == 2:
            inside = letter[:n] | letter[1:n + 1]
        hashed = np.full(n, size, np.uint32)
        for i in range(size):
            hashed = (hashed ^ codes[i:n + i]) * np.uint32(0x01000193)
        hashed = hashed[inside]
        found.append((hashed ^ (hashed >> np.uint32(15))) & np.uint32(BUCKETS - 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Scores of every subword for each language, and the level of rejection."""

    languages: list[str]
    table: np.ndarray
    reject_below: float = 0.0

    def scores(self, text: str) -> np.ndarray | None:
        """Average score per language; None for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), 1 << 16):  # a long text in pieces, for bounded arrays
            found = subwords(characters(text[start:start + (1 << 16)]))
            total += np.take(self.table, found, axis=0).sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / count if count else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        scores = self.scores(text) if text and self.languages else None
        if scores is None:
            return UNKNOWN, 0.0, True
        chances = softmax(scores)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.reject_below)


def _gradient_descent(pieces: list[np.ndarray], labels: np.ndarray, languages: int,
                      epochs: int, rate: float, seed: int) -> np.ndarray:
    """Train embeddings and softmax; returns their product, a score table."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, languages)).astype(np.float32)
    steps = max(1, epochs * (len(pieces) // 32 + 1))
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for start in range(0, len(order), 32):
            batch = order[start:start + 32]
            sizes = np.array([len(pieces[i]) for i in batch])
            ids = np.concatenate([pieces[i] for i in batch])
            begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            average = np.add.reduceat(embeddings[ids], begins, axis=0) / sizes[:, None]
            error = softmax(average @ weights)
            error[np.arange(len(batch)), labels[batch]] -= 1
            step = rate * (1 - done / steps)
            back = error @ weights.T
            weights -= step * (average.T @ error) / len(batch)
            # Every subword of a piece takes the same share of its piece's gradient.
            order_ids = np.argsort(ids, kind="stable")
            touched, first = np.unique(ids[order_ids], return_index=True)
            shares = np.repeat(back / np.sqrt(sizes)[:, None], sizes, axis=0)[order_ids]
            embeddings[touched] -= step * np.add.reduceat(shares, first, axis=0)
            done += 1
    return embeddings @ weights


def train_language_model(texts: list[str], languages: list[str], epochs: int = 2,
                         rate: float = 0.5, rejected_share: float = 0.002,
                         reject_margin: float = 0.2, seed: int = 7) -> LanguageModel:
    """Fit a model on labelled texts.

    Texts are cut into pieces of ``PIECE`` characters, so short texts are known
    too.  A tenth of the texts is kept aside: the temperature that gives their
    pieces the least log loss calibrates the scores, and a share of
    ``rejected_share`` of them, the least certain, lies below the level of rejection,
    so short but plain texts stay: it exceeds an even chance among the languages by at most
    ``reject_margin`` of what is left to certainty.  With a single language every text
    that has letters is certain, and none is rejected.
    Without usable texts, every prediction is ``und``.
    """
    names = sorted(set(languages))
    pieces, labels, owner = [], [], []
    for k, (text, language) in enumerate(zip(texts, languages, strict=True)):
        for start in range(0, len(text), PIECE):
            found = subwords(characters(text[start:start + PIECE]))
            if len(found):
                pieces.append(found)
                labels.append(names.index(language))
                owner.append(k)
    if not pieces:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    label, aside = np.array(labels), np.array(owner) % 10 == 9
    learn = np.flatnonzero(~aside)
    table = _gradient_descent([pieces[i] for i in learn], label[learn], len(names), epochs, rate, seed)
    model = LanguageModel(names, table)
    if not aside.any():
        return model
    scores = np.array([table[pieces[i]].mean(axis=0) for i in np.flatnonzero(aside)])
    truth = label[aside]

    def log_loss(scale: float) -> float:
        return -np.log(softmax(scores * scale)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.table = (table * min(np.geomspace(0.1, 30, 40), key=log_loss)).astype(np.float32)
    sure = [model.predict(text)[1] for k, text in enumerate(texts) if k % 10 == 9]
    even = 1 / len(names)
    model.reject_below = float(min(even + reject_margin * (1 - even), np.quantile(sure, rejected_share)))
    return model


def fit_language_model(documents: DataFrame, sample_rows: int = 1000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample_rows`` documents not held out."""
    sample = sample_texts(documents, documents, "lang", sample_rows)
    return train_language_model(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(documents: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """Add the struct ``into``: ``lang_pred``, ``score`` and ``rejected``.

    Null texts and texts without a letter get ``und``, score 0 and are rejected.
    Whole texts are read; only ``text`` decides.
    """
    hand_over_few(documents.sparkSession)
    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts],
                               columns=["lang_pred", "score", "rejected"])

    return documents.withColumn(into, predict(F.col("text")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, rejected."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(documents.select("doc_id", "text"), fit_language_model(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: drop the documents whose language the model rejects.

    Where no document names its language there is no model, and all texts with letters stay.
    """
    model = fit_language_model(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    own = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    found = identify_languages(own, model)
    return found.where(~F.col("language.rejected")).select("document.*")
