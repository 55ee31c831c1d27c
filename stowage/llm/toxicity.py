"""Toxicity from a small bidirectional gated recurrent network, trained here in numpy.

A word enters as two vectors: its own embedding if it is common in the training texts,
and the average embedding of its hashed character trigrams.  Gated recurrent units read
windows of words in both directions, attention pools each window into one vector, and a
text scores as its most toxic window.  Windows overlap by half and cover whole texts, so
one insult in a long text counts as much as in a short one.

Training alternates: the network picks the window of each labelled text that it finds
most toxic, then learns from those and from some random ones.  Texts kept aside choose
the epoch to keep.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.training_rows import hand_over_few, held_out, sample_texts

WINDOW, STRIDE = 32, 16
HIDDEN, WORD, CHAR = 8, 8, 8
TRIGRAMS = 1 << 12
BATCH_WORDS, BATCH_WINDOWS = 200_000, 4096
WORDS = re.compile(r"\w+")


def trigram_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every character of every word, and each word's length."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
    hashed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B)
              ^ codes[2:] * np.uint32(0xC2B2AE35))
    hashed = (hashed ^ (hashed >> np.uint32(13))) % np.uint32(TRIGRAMS)
    return hashed[codes[1:-1] != 32], np.fromiter(map(len, words), np.int64, len(words))


def windows_of(n_words: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text; one even if it is empty."""
    return np.arange(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


def _squash(x: np.ndarray) -> np.ndarray:
    """Logistic function by way of tanh, which numpy computes fastest."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Indexed:
    """Texts as word numbers, one after another, and what the network knows of each distinct word."""

    ids: np.ndarray
    sizes: np.ndarray
    own: np.ndarray
    trigrams: np.ndarray
    lengths: np.ndarray


@dataclass
class ToxicityModel:
    """Vocabulary and weights: embeddings, two recurrent directions, attention, output."""

    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray]

    @staticmethod
    def new(vocabulary: dict[str, int], seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)

        def drawn(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        weights = {"word": drawn(len(vocabulary) + 1, WORD, scale=0.3), "char": drawn(TRIGRAMS, CHAR, scale=0.3),
                   "attend": drawn(2 * HIDDEN, scale=0.3), "out": drawn(2 * HIDDEN, scale=0.3),
                   "bias": np.full(1, -2, np.float32)}
        for way in ("ahead", "back"):
            weights[f"{way}_in"] = drawn(WORD + CHAR, 3 * HIDDEN, scale=0.3)
            weights[f"{way}_own"] = drawn(HIDDEN, 3 * HIDDEN, scale=0.3)
            weights[f"{way}_bias"] = np.zeros(3 * HIDDEN, np.float32)
        return ToxicityModel(vocabulary, weights)

    def inputs(self, words: Indexed) -> np.ndarray:
        """Input vectors of distinct words; row 0 stands for no word."""
        vectors = np.zeros((len(words.own) + 1, WORD + CHAR), np.float32)
        if len(words.own):
            begins = np.cumsum(words.lengths) - words.lengths
            vectors[1:, :WORD] = self.weights["word"][words.own]
            sums = np.add.reduceat(np.take(self.weights["char"], words.trigrams, axis=0), begins)
            vectors[1:, WORD:] = sums / words.lengths[:, None]
        return vectors

    def forward(self, projected: dict[str, np.ndarray], ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Score windows of word ids (time, window).  ``keep`` collects what training needs."""
        steps, n = ids.shape
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        there = ids > 0
        for way, order, part in (("ahead", range(steps), slice(0, HIDDEN)),
                                 ("back", range(steps - 1, -1, -1), slice(HIDDEN, None))):
            own, state = self.weights[f"{way}_own"], np.zeros((n, HIDDEN), np.float32)
            for t in order:
                given, past = np.take(projected[way], ids[t], axis=0), state @ own
                gates = _squash(given[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
                reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
                moved = np.where(there[t][:, None], new + update * (state - new), state)
                if keep is not None:
                    keep.append((way, t, state, past[:, 2 * HIDDEN:], reset, update, new))
                state = states[t, :, part] = moved
        attention = np.where(there, states @ self.weights["attend"], -1e9)
        attention = np.exp(attention - attention.max(axis=0)) * there
        attention /= np.maximum(attention.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if keep is not None:
            keep.append((states, attention, pooled))
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {way: vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("ahead", "back")}

    def index(self, texts: list[list[str]]) -> Indexed:
        """Number the distinct words of tokenised texts, from 1 on."""
        ids = {word: k for k, word in enumerate(dict.fromkeys(w for words in texts for w in words), 1)}
        own = np.fromiter((self.vocabulary.get(w, 0) for w in ids), np.int64, len(ids))
        every = np.fromiter((ids[w] for words in texts for w in words), np.int64)
        return Indexed(every, np.array([len(words) for words in texts]), own, *trigram_ids(list(ids)))

    def window_scores(self, texts: Indexed) -> list[np.ndarray]:
        """Scores, before the logistic function, of all windows of each text."""
        projected = self.project(self.inputs(texts))
        padded = np.concatenate([texts.ids, np.zeros(WINDOW, np.int64)])
        ends = np.cumsum(texts.sizes)
        starts = [windows_of(n) for n in texts.sizes]
        counts = np.array([len(s) for s in starts])
        first = np.concatenate(starts) + np.repeat(ends - texts.sizes, counts)
        end = np.repeat(ends, counts)
        scores = np.empty(len(first), np.float32)
        for at in range(0, len(first), BATCH_WINDOWS):
            part = slice(at, at + BATCH_WINDOWS)
            place = first[part] + np.arange(WINDOW)[:, None]
            ids = np.where(place < end[part], np.take(padded, place), 0)
            scores[part] = self.forward(projected, ids)
        return np.split(scores, np.cumsum(counts)[:-1])

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Score, 0 to 1, of whole texts: that of their most toxic window."""
        found, waiting, size = [], [], 0

        def flush() -> None:
            found.extend(float(_squash(s.max())) for s in self.window_scores(self.index(waiting)))
            waiting.clear()

        for text in texts:
            words = WORDS.findall(text.lower()) if text else []
            if waiting and size + len(words) > BATCH_WORDS:
                flush()
                size = 0
            waiting.append(words)
            size += len(words)
        if waiting:
            flush()
        return np.array(found)


def gradients(model: ToxicityModel, windows: list[list[str]], label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over windows of words, for every weight."""
    w = model.weights
    words = model.index(windows)
    ids = np.zeros((len(windows), WINDOW), np.int64)
    ids[np.arange(WINDOW) < words.sizes[:, None]] = words.ids
    ids = ids.T
    vectors = model.inputs(words)
    keep: list = []
    score = model.forward(model.project(vectors), ids, keep)
    error = ((_squash(score) - label) / len(label)).astype(np.float32)
    states, attention, pooled = keep.pop()
    found = {name: np.zeros_like(value) for name, value in w.items()}
    found["out"], found["bias"][0] = pooled.T @ error, error.sum()
    from_pool = error[:, None] * w["out"]
    weight = np.einsum("tnh,nh->tn", states, from_pool)
    weight = attention * (weight - (attention * weight).sum(axis=0))
    found["attend"] = np.einsum("tn,tnh->h", weight, states)
    from_states = attention[:, :, None] * from_pool + weight[:, :, None] * w["attend"]
    from_vectors = np.zeros_like(vectors)
    carried = {way: np.zeros((len(windows), HIDDEN), np.float32) for way in ("ahead", "back")}
    for way, t, state, past, reset, update, new in reversed(keep):
        there = (ids[t] > 0)[:, None]
        part = slice(0, HIDDEN) if way == "ahead" else slice(HIDDEN, None)
        total = carried[way] + from_states[t, :, part]
        moved = np.where(there, total, 0)
        to_new = moved * (1 - update) * (1 - new ** 2)
        to_gates = [to_new * past * reset * (1 - reset), moved * (state - new) * update * (1 - update)]
        to_past = np.hstack([*to_gates, to_new * reset])
        given = np.hstack([*to_gates, to_new])
        found[f"{way}_own"] += state.T @ to_past
        found[f"{way}_in"] += vectors[ids[t]].T @ given
        found[f"{way}_bias"] += given.sum(axis=0)
        np.add.at(from_vectors, ids[t], given @ w[f"{way}_in"].T)
        carried[way] = np.where(there, moved * update + to_past @ w[f"{way}_own"].T, total)
    np.add.at(found["word"], words.own, from_vectors[1:, :WORD])
    shares = from_vectors[1:, WORD:] / words.lengths[:, None]
    np.add.at(found["char"], words.trigrams, np.repeat(shares, words.lengths, axis=0))
    found["word"][0] = 0
    return found


def train_toxicity_model(texts: list[str], labels: np.ndarray, steps: int = 1000, rate: float = 0.01,
                         common_in: int = 8, seed: int = 5) -> ToxicityModel:
    """Fit a network on texts labelled 0 or 1.

    Words found in at least ``common_in`` texts get embeddings of their own; rarer ones
    are known by their characters, so the network can't learn single texts by heart.
    A small sample is passed over more often, up to 80 times, so that about ``steps``
    batches are learned; a large one 16 times.
    """
    words = [WORDS.findall(text.lower()) for text in texts]
    seen = Counter(w for found in words for w in set(found))
    vocabulary = {w: k for k, w in enumerate(sorted(w for w, n in seen.items() if n >= common_in), 1)}
    model = ToxicityModel.new(vocabulary, seed)
    labels = np.asarray(labels, np.float32)
    if len(labels) == 0:
        return model
    rng = np.random.default_rng(seed)
    indexed = model.index(words)
    aside = np.arange(len(labels)) % 8 == 7
    learn = np.flatnonzero(~aside)
    means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    epochs = min(80, max(16, steps * 64 // (2 * len(learn) + 1)))
    best, done = (np.inf, model.weights), 0
    for epoch in range(epochs):
        scores = model.window_scores(indexed)
        tops = np.array([s.max() for s in scores])
        if aside.any() and epoch:
            loss = np.logaddexp(0, np.where(labels > 0, -tops, tops))[aside].mean()
            if loss < best[0]:
                best = loss, {k: v.copy() for k, v in model.weights.items()}
        chosen = []
        for i in learn:
            starts = windows_of(len(words[i]))
            picks = {rng.integers(len(starts))} if epoch < 3 else {int(scores[i].argmax())}
            if labels[i] == 0:
                picks.add(rng.integers(len(starts)))
            chosen += [(i, starts[p]) for p in picks]
        order = rng.permutation(len(chosen))
        for at in range(0, len(order), 64):
            batch = [chosen[k] for k in order[at:at + 64]]
            found = gradients(model, [words[i][s:s + WINDOW] for i, s in batch], labels[[i for i, _ in batch]])
            done += 1
            for name, slope in found.items():
                first, second = means[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                move = first / (1 - 0.9 ** done) / (np.sqrt(second / (1 - 0.999 ** done)) + 1e-6)
                model.weights[name] -= (rate * (1 - epoch / epochs) * move).astype(np.float32)
    if np.isfinite(best[0]):
        model.weights = best[1]
    return model


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> ToxicityModel:
    """Learn ``toxic`` from at most ``sample_rows`` labelled documents that are not held out."""
    sample = sample_texts(documents, labels, "toxic", sample_rows)
    return train_toxicity_model(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add ``into``, 0 to 1, from ``text`` alone; null and empty texts count as one empty window."""
    hand_over_few(documents.sparkSession)
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return documents.withColumn(into, score(F.col("text")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from 0.5)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_toxicity(documents, model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
