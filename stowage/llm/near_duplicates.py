"""Near-duplicate documents: HyperMinHash to find families, full sets to confirm links.

1. Each text becomes its set of hashed word shingles.  Texts with equal sets are one
   from here on, so thousands of copies cost no more than one.
2. A set is summed up in ``BUCKETS`` registers.  Each keeps, for the least hash in its
   bucket, the number of leading zeros and the ``MANTISSA`` bits after them.  Registers
   are cut into bands; sets with an equal band are worth comparing.
3. Among the sets that share a band, some serve as centres.  A set near a centre, by the
   registers' Jaccard estimate corrected for chance collisions, joins its family.  The
   radius leaves room for both sides of any link, since Jaccard distance obeys the
   triangle inequality; so linked sets share a family.  Each set leaves the task with one
   row, which names the first of its family.
4. Inside a family, full sets are compared exactly.  From a linked set the search goes on
   to its neighbours until every set has been visited, and only one link per set is kept.
   A large family is compared in blocks, each with every other, in separate tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.arrays import ranges
from stowage.llm.components import connected_components
from stowage.llm.shingles import mix, shingle_sets
from stowage.llm.training_rows import hand_over_few
from stowage.session import work_dir

BUCKETS, BAND, MANTISSA = 64, 4, 10
EMPTY = np.uint16(0xFFFF)
DOUBT = 0.1
GROUP_SETS = 5000
BLOCK_SHINGLES = 1_000_000
SIGNED = "n_shingles long, content binary, registers binary, bands array<long>"


def registers(shingles: np.ndarray) -> np.ndarray:
    """Compressed minimum per bucket: leading zeros in the upper bits, then the mantissa."""
    found = np.full(BUCKETS, EMPTY, np.uint16)
    mixed = mix(shingles + np.uint64(77))
    bucket, rest = (mixed & np.uint64(BUCKETS - 1)).astype(np.int64), mixed >> np.uint64(6)
    order = np.lexsort((rest, bucket))
    filled, first = np.unique(bucket[order], return_index=True)
    least = rest[order][first].astype(np.float64) + 1
    mantissa, exponent = np.frexp(least)
    found[filled] = ((58 - np.minimum(exponent, 58)).astype(np.int64) << MANTISSA) \
        + ((mantissa - 0.5) * 2 * (1 << MANTISSA)).astype(np.int64)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One number per band with at least one register filled."""
    bands = found.reshape(-1, BAND).astype(np.uint64)
    keys = mix(bands @ np.array([1 << (16 * k) for k in range(BAND)], np.uint64) + np.uint64(1))
    keys = mix(keys + np.arange(len(bands), dtype=np.uint64))
    return keys[(bands != EMPTY).any(axis=1)].view(np.int64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set to others from registers, less what chance makes equal."""
    filled = (others != EMPTY) | (one != EMPTY)
    equal = ((others == one) & filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1)
    chance = 2.0 ** -MANTISSA / 3
    return (equal - chance) / (1 - chance)


def sign(texts: pd.Series, size: int, percent: int) -> pd.DataFrame:
    """Set size, digest, registers and bands per text.

    Sets so small that one more shingle breaks any link need no bands.
    """
    rows = []
    for shingles in shingle_sets(texts.tolist(), size):
        found = registers(shingles)
        linkable = len(shingles) * (100 - percent) >= percent
        rows.append((len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None,
                     found.tobytes(), band_keys(found) if linkable else []))
    return pd.DataFrame(rows, columns=["n_shingles", "content", "registers", "bands"])


def families(found: np.ndarray, percent: int, level: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Centres among the sets of one band, and for each set the first one of its family.

    ``found`` has a row of registers per set.  ``level`` 2 joins the centres of a group
    that was split, with a wider radius.
    """
    link = percent / 100
    near = 1 - (3 * level - 1) * (1 - link) - DOUBT
    waiting, centres, label = np.ones(len(found), bool), [], np.arange(len(found))
    while waiting.any():
        centre = int(waiting.argmax())
        likeness = estimate(found[centre], found)
        waiting[centre] = False
        waiting &= likeness < link
        centres.append(centre)
        joined = np.unique(label[likeness >= near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return np.array(centres), label


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups and where each begins, from rows sorted by ``band`` and ``part``."""
    held = None
    for batch in itertools.chain(batches, [None]):
        tables = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None]
        if not tables:
            return
        table = pa.concat_tables(tables)
        keys = np.stack([table["band"].to_numpy(), table["part"].to_numpy()])
        begins = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        if batch is None:
            yield table, begins
        else:
            held = table.slice(begins[-1])
            if len(begins) > 1:
                yield table.slice(0, begins[-1]), begins[:-1]


def family_edges(percent: int, level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges from each set to the first of its family; of split groups, also their centres."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_groups(batches):
            found = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
            first, again = np.arange(len(found)), np.zeros(len(found), bool)
            split = table["split"].to_numpy()
            for begin, end in zip(begins, [*begins[1:], len(found)], strict=True):
                centres, label = families(found[begin:end], percent, level)
                first[begin:end] = begin + label
                again[begin + centres] = split[begin] and level == 1
            ids = table["id"].to_numpy()
            rows = pa.table({"a": ids[first], "b": ids, "band": pa.array(table["band"].to_numpy(), mask=~again),
                             "registers": pa.array(table["registers"].to_pylist(), pa.binary(), mask=~again)})
            yield from rows.filter(pa.array((ids[first] != ids) | again)).combine_chunks().to_batches()

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of those it is linked with directly or through others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, begins = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    ends = np.cumsum(sizes)
    label = np.full(len(sets), -1)
    for start in range(len(sets)):
        if label[start] >= 0:
            continue
        label[start], queue = start, [start]
        while queue:
            one = queue.pop()
            own = shingle[ends[one] - sizes[one]:ends[one]]
            place = ranges(begins[own], begins[own + 1] - begins[own])
            shared = np.bincount(holders[place], minlength=len(sets))
            found = np.flatnonzero((100 * shared >= percent * (sizes + sizes[one] - shared)) & (label < 0))
            label[found] = start
            queue.extend(found.tolist())
    return label


def in_pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Deal ``id`` to as many blocks as ``blocks`` says; a row appears once per pair its block is in.

    ``low`` and ``high`` name the pair, so any two rows of the same group meet in one of them.
    """
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = rows.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (every.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("block", "other"))


def find_families(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """``id`` and ``family`` of the sets that share a band and are near a common centre.

    ``sets`` has ``id``, ``bands`` and ``registers``.  Of the sets in a band only ids are
    shuffled first; registers follow for those that have company.  Groups of more than
    ``GROUP_SETS`` are split, and their centres meet in a second pass.  Where few sets are
    near each other nearly all are centres, so these are dealt to blocks of that size, and
    every two blocks meet in a group of their own.
    """
    keys = sets.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_SETS)
    part = F.pmod(F.xxhash64("id"), parts).alias("part")
    grouped = (keys.join(shared, "band").select("id", "band", part, (parts > 1).alias("split"))
               .join(sets.select("id", "registers"), "id"))
    edge = "a long, b long, band long, registers binary"
    (grouped.repartition("band", "part").sortWithinPartitions("band", "part", "id")
     .mapInArrow(family_edges(percent, 1), edge).write.parquet(path))
    near = sets.sparkSession.read.schema(edge).parquet(path)
    centres = near.where("band IS NOT NULL").selectExpr("b AS id", "band", "true AS split", "registers")
    blocks = centres.groupBy("band").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("blocks"))
    pairs = in_pairs_of_blocks(centres.join(F.broadcast(blocks), "band"))  # few bands are split
    joined = (pairs.withColumn("part", F.col("low").cast("long") * F.col("blocks") + F.col("high"))
              .repartition("band", "part").sortWithinPartitions("band", "part", "id")
              .mapInArrow(family_edges(percent, 2), edge))
    edges = near.union(joined).where("a <> b").select("a", "b").distinct()
    return connected_components(edges).withColumnRenamed("label", "family")


def confirm_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a`` and ``b``, found on full sets, that connect the sets of each family.

    ``members`` has ``id``, ``family`` and ``n_shingles``.  A family of more than
    ``BLOCK_SHINGLES`` is dealt to blocks, and every two blocks meet in one task.
    """
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    pairs = in_pairs_of_blocks(members.join(blocks, "family")).select("id", "family", "low", "high")

    def confirm(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        found = list(shingle_sets(group["text"].to_pylist(), size))
        label = linked_sets([found[k] for k in order], percent)
        linked = label != np.arange(len(label))
        return pa.table({"a": ids[order][label[linked]], "b": ids[order][linked]})

    return pairs.join(texts, "id").groupBy("family", "low", "high").applyInArrow(confirm, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``doc_id`` and ``text``: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths.  ``component_id`` is the smallest ``doc_id`` reachable
    over links; ``kept`` marks that document.  Null, empty and wordless texts have no
    shingles and are linked with nothing.  Documents without an id are always kept.
    """
    spark = documents.sparkSession
    hand_over_few(spark)
    path = work_dir(spark, "near-duplicates")

    @F.pandas_udf(SIGNED)
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield sign(texts, size, percent)

    documents.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*").write.parquet(f"{path}/signed")
    every = spark.read.parquet(f"{path}/signed")
    first = F.struct(F.col("doc_id").alias("id"), "n_shingles", "registers", "bands")
    (every.where("content IS NOT NULL").groupBy("content").agg(F.min_by(first, "doc_id").alias("s"))
     .select("content", "s.*").write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    members = find_families(sets, percent, f"{path}/near").join(sets.select("id", "n_shingles"), "id")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    component = connected_components(confirm_links(members, texts, size, percent))
    by_content = sets.join(component, "id", "left").select("content", F.coalesce("label", "id").alias("first"))
    return (every.join(by_content, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents by three-word shingles and a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=3, percent=85)


def one_row_per_text(documents: DataFrame) -> DataFrame:
    """Rows with an id, one per id and text, and a ``_number`` of their own.

    The number is the id; further texts of an id get one above all usual ids.
    """
    single = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    first = single.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("_first"))
    further = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    number = F.when(F.xxhash64("text") == F.col("_first"), F.col("doc_id")).otherwise(further)
    return single.join(first, "doc_id").withColumn("_number", number).drop("_first")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: keep the first document of each group of near-duplicates.

    Of rows with the same id and text one stays.  Different texts of one id are judged
    apart.  Rows without an id stay.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    repeated = documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        dropped = near_duplicates(documents).where(~F.col("kept")).select("doc_id")
        return documents.join(dropped, "doc_id", "left_anti").select(*columns)
    path = work_dir(spark, "repeated-ids")
    one_row_per_text(documents).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text"))
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_number"))
    kept = rows.join(dropped, "_number", "left_anti").select(*columns)
    return kept.union(documents.where("doc_id IS NULL"))
