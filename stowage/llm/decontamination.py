"""Find benchmark items inside training documents.

The benchmark becomes a small BM25 inverted index.  Every document is cut into passages
that overlap by half and are twice as long as the longest item, so a copied item always
lies whole in one of them, and every passage is a query.  Impacts are scaled so that a
score is the share of an item's own BM25 weight that a passage covers; all items above a
threshold are retrieved.

Retrieval prunes as block-max WAND does, for many passages at once: a passage whose terms
cannot reach the threshold even with each term's best impact is skipped, then every block
of items whose own best impacts fall short, and only what is left is scored.  Since upper
bounds never underestimate, nothing above the threshold is lost.  A retrieved item counts
as leaked if the passage repeats at least half of its word sequences, so edited and cut
copies are found too; where the benchmark gives answers apart, half of the question's and
half of the answer's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.arrays import ranges
from stowage.llm.training_rows import hand_over_few

K1, B = 1.2, 0.75
BLOCK = 8
COVERED = 0.6
OVERLAP = 0.5
SHINGLE = 5
PART_BYTES = 8 << 20
BATCH_WORDS = 200_000
WORDS = re.compile(r"\w+")
FOUND = "item_id long, score double, question_overlap double, answer_overlap double"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall(text.lower()) if text else []


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of ``SHINGLE`` words; a shorter sequence is one run."""
    size = min(SHINGLE, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of a part's word runs that a passage repeats; 1 for an empty part."""
    wanted = shingles(part)
    if not wanted:
        return 1.0
    size = len(next(iter(wanted)))
    return len(wanted & {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)}) / len(wanted)


@dataclass
class ItemIndex:
    """Postings by term, in item order, with the best impact per term and per block."""

    items: list[tuple[int, list[str], list[str]]]
    terms: dict[str, int]
    begins: np.ndarray
    item: np.ndarray
    impact: np.ndarray
    block_begins: np.ndarray
    block: np.ndarray
    block_best: np.ndarray
    best: np.ndarray
    stride: int

    @staticmethod
    def build(items: list[tuple], holding: dict[str, int], total: int, mean: float) -> ItemIndex:
        """``items``: id, text and, where it is given apart, the answer.

        ``holding``: in how many of all ``total`` items a term occurs; ``mean``: their mean length.
        """
        read = [(i, words_of(text), words_of(answer[0]) if answer else []) for i, text, *answer in items]
        read = sorted((r for r in read if r[1]), key=lambda r: (len(r[1]) + len(r[2]), r[0]))
        postings: list[tuple[int, int, float]] = []
        terms: dict[str, int] = {}
        for number, (_, text, answer) in enumerate(read):
            words = text + answer
            norm = K1 * (1 - B + B * len(words) / mean)
            weight = {}
            for term in dict.fromkeys(words):
                times, rare = words.count(term), holding[term]
                weight[term] = np.log(1 + (total - rare + 0.5) / (rare + 0.5)) * times * (K1 + 1) / (times + norm)
            whole = sum(weight.values())
            postings += [(terms.setdefault(t, len(terms)), number, w / whole) for t, w in weight.items()]
        table = pd.DataFrame(postings, columns=["term", "item", "impact"]).sort_values(["term", "item"])
        table["block"] = table["item"] // BLOCK
        blocks = table.groupby(["term", "block"], as_index=False)["impact"].max()
        every = np.arange(len(terms) + 1)
        longest = max((len(text) + len(answer) for _, text, answer in read), default=1)
        return ItemIndex(read, terms,
                         np.searchsorted(table["term"], every), table["item"].to_numpy(), table["impact"].to_numpy(),
                         np.searchsorted(blocks["term"], every), blocks["block"].to_numpy(),
                         blocks["impact"].to_numpy(), table.groupby("term")["impact"].max().to_numpy(), longest)

    def search(self, texts: list[list[str]], threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """For tokenised texts: (text, first word of a passage, item, score) of all at or above the threshold."""
        sizes = np.array([len(words) for words in texts])
        ids = np.fromiter((self.terms.get(w, -1) for words in texts for w in words), np.int64, sizes.sum())
        steps = np.maximum(-(-sizes // self.stride) - 1, 1)
        first = np.cumsum(steps) - steps
        text = np.repeat(np.arange(len(texts)), sizes)
        step = (np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // self.stride
        known = ids >= 0
        ids, text, step = ids[known], text[known], step[known]
        passage = np.concatenate([first[text] + np.minimum(step, steps[text] - 1), first[text] + np.maximum(step - 1, 0)])
        pairs = np.unique(passage * len(self.terms) + np.tile(ids, 2))
        passage, term = pairs // max(len(self.terms), 1), pairs % max(len(self.terms), 1)
        bound = np.bincount(passage, self.best[term], steps.sum()) >= threshold
        passage, term = passage[bound[passage]], term[bound[passage]]
        blocks, items = -(-len(self.items) // BLOCK), len(self.items)
        counts = np.diff(self.block_begins)[term]
        place = ranges(self.block_begins[term], counts)
        # Only blocks that share a term with a passage are held, not every pair of both.
        cells, where = np.unique(np.repeat(passage, counts) * blocks + self.block[place], return_inverse=True)
        open_cells = cells[np.bincount(where, self.block_best[place], len(cells)) >= threshold]
        alive = np.isin(passage, open_cells // max(blocks, 1))
        passage, term = passage[alive], term[alive]
        counts = np.diff(self.begins)[term]
        place = ranges(self.begins[term], counts)
        passage, item = np.repeat(passage, counts), self.item[place]
        scored = np.isin(passage * blocks + item // BLOCK, open_cells)
        cells, where = np.unique(passage[scored] * items + item[scored], return_inverse=True)
        scores = np.bincount(where, self.impact[place][scored], len(cells))
        for cell, score in zip(cells[scores >= threshold], scores[scores >= threshold], strict=True):
            number, found = divmod(int(cell), items)
            owner = int(np.searchsorted(first, number, "right") - 1)
            yield owner, (number - int(first[owner])) * self.stride, found, float(score)

    def leaks(self, texts: list[list[str]], threshold: float = COVERED) -> list[tuple[int, int, float, float, float]]:
        """(text, item id, score, question and answer overlap) of verified items, the best passage of each."""
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for owner, start, item, score in self.search(texts, threshold - 1e-9):
            passage = texts[owner][start:start + 2 * self.stride]
            item_id, question, answer = self.items[item]
            asked, answered = overlap(question, passage), overlap(answer, passage)
            if min(asked, answered) >= OVERLAP:
                best[owner, item_id] = max(best.get((owner, item_id), (0, 0, 0)), (score, asked, answered))
        return [(*key, *value) for key, value in best.items()]


def in_batches(texts: pd.Series) -> Iterator[tuple[int, list[list[str]]]]:
    """Tokenised texts in lists of bounded size, each with the place of its first text."""
    words, size, start = [], 0, 0
    for number, text in enumerate(texts, 1):
        words.append(words_of(text))
        size += len(words[-1])
        if size >= BATCH_WORDS or number == len(texts):
            yield start, words
            words, size, start = [], 0, number


@F.pandas_udf(T.ArrayType(T.StringType()))
def item_words(texts: pd.Series) -> pd.Series:
    return texts.map(words_of)


def build_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over ``item_id`` and ``text``, each of a bounded size that can be sent to every task.

    If there is a column ``answer``, ``text`` is the question alone.  Term statistics cover
    all items, however many parts their size asks for.  Items whose ``text`` has no words
    are left out.
    """
    hand_over_few(items.sparkSession)
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    items = items.select("item_id", "text", answer.cast("string").alias("answer")).where(F.length("text") > 0).distinct()
    words = (items.withColumns({"asked": item_words("text"), "answered": item_words("answer")})
             .where(F.size("asked") > 0).withColumn("words", F.concat("asked", "answered")))
    bytes_each = F.octet_length(F.concat_ws(" ", "text", "answer"))
    size, total, mean = words.agg(F.sum(bytes_each), F.count("*"), F.avg(F.size("words"))).first()
    parts = (size or 0) // PART_BYTES + 1
    holding = words.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").count()
    for part in range(parts if total else 0):
        own = words.where(F.pmod(F.xxhash64("item_id", "text", "answer"), F.lit(parts)) == part)
        terms = own.select(F.explode("words").alias("term")).distinct()
        yield ItemIndex.build([tuple(r) for r in own.select("item_id", "text", "answer").collect()],
                              dict(holding.join(terms, "term").collect()), total, mean)


def find_leaks(documents: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Leaked items of every document: ``key`` and ``FOUND``, one row per document and item.

    Null and empty texts leak nothing, and neither does an empty benchmark.  Case and
    punctuation don't matter.  Items without an answer of their own are judged as a whole:
    ``question_overlap`` is that of all their text, ``answer_overlap`` is 1.
    """
    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, {FOUND}"
    columns = [key, *(c.split()[0] for c in FOUND.split(", "))]
    found = documents.sparkSession.createDataFrame([], schema)
    for index in build_indexes(items):
        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start, words in in_batches(batch["text"]):
                    rows = [(batch[key].iloc[start + owner], *rest) for owner, *rest in index.leaks(words)]
                    yield pd.DataFrame(rows, columns=columns)

        found = found.union(documents.select(key, "text").mapInPandas(search, schema))
    return found


def holds_none_of(index: ItemIndex) -> Callable[[str], Column]:
    """A column function that tells whether a text holds none of an index's items."""
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            kept = np.ones(len(texts), bool)
            for start, words in in_batches(texts):
                kept[[start + owner for owner, *_ in index.leaks(words)]] = False
            yield pd.Series(kept)

    return clean


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns and without a shuffle."""
    for index in build_indexes(items):
        documents = documents.where(holds_none_of(index)("text"))
    return documents


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark items found in documents: doc_id, item_id, score and overlaps."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def drop_leaked_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: drop the documents that hold a benchmark item."""
    return without_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
