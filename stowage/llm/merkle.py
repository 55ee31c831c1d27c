"""Merkle manifest of a dataset: one digest that vouches for every document.

Documents of one language are the leaves of a tree, in the order of their ids; the
languages' tops form a tree of their own, whose top is the root.  Two neighbours become
one node of the next level, and a last one without neighbour is digested alone.

Trees are built in aligned blocks of ``2 ** span`` neighbours: each task folds whole
blocks, and the blocks' tops are the leaves of the next round.  A changed document makes
a new version of the tree.  Within its block it copies only the nodes above its leaf and
shares all others; above the block it copies on, with siblings that the whole block has in
common.  So a version costs one digest a level, and the original tree stays as it is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.positions import with_places
from stowage.session import work_dir

SPAN = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_FOREST = "all"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes; ``-`` stands for null.

    ``changed`` gives other values for some of ``FIELDS``.
    """
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], block: int, span: int) -> list[list[str]]:
    """The levels of one block, its top last.

    The first block of a tree is its only one unless it is full, and then ends at its top;
    others are raised as many levels as a full one.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (block > 0 and len(levels) <= span):
        below = levels[-1]
        levels.append([_digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def _tops(key: tuple, rows: pd.DataFrame, span: int) -> pd.DataFrame:
    levels = _levels(rows.sort_values("place")["node"].tolist(), key[1], span)
    return pd.DataFrame([(key[0], key[1], levels[-1][0])], columns=["tree", "place", "node"])


def _sibling_paths(levels: list[list[str]]) -> list[list[str]]:
    """For each leaf, its siblings up to the top: the side they are on and their digest, or ''."""
    def sibling(level: list[str], place: int) -> str:
        other = place ^ 1
        return "" if other >= len(level) else "<>"[other > place] + level[other]

    return [[sibling(level, place >> height) for height, level in enumerate(levels[:-1])]
            for place in range(len(levels[0]))]


def _with_path(key: tuple, rows: pd.DataFrame, above: pd.DataFrame, span: int) -> pd.DataFrame:
    """Nodes with all their siblings up to the root."""
    rows = rows.sort_values("place")
    paths = _sibling_paths(_levels(rows["node"].tolist(), key[1], span))
    higher = list(above["path"].iloc[0])
    return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": [p + higher for p in paths]})


def _copy(node: str, path: list[str]) -> str:
    """Top of the version in which ``node`` lies where ``path`` begins: one new node a level."""
    for sibling in path:
        node = _digest(sibling[1:], node) if sibling[:1] == "<" else _digest(node, sibling[1:])
    return node


def _proofs(key: tuple, rows: pd.DataFrame, above: pd.DataFrame, span: int) -> pd.DataFrame:
    rows = rows.sort_values("place")
    levels = _levels(rows["node"].tolist(), key[1], span)
    higher = list(above["path"].iloc[0])
    shared = "".join(s[1:] for s in higher)
    found = [("".join(s[1:] for s in path) + shared, _copy(_copy(version, path), higher))
             for version, path in zip(rows["version"], _sibling_paths(levels), strict=True)]
    return pd.DataFrame({"doc_id": rows["doc_id"], "tree": rows["tree"], "leaf": rows["node"],
                         "proof_sha256": [_digest(proof) for proof, _ in found],
                         "folded_root": [folded for _, folded in found]})


def verify_versions(documents: DataFrame, span: int = SPAN) -> DataFrame:
    """Prove each document of the dataset, and check the version of it that is at hand.

    ``documents`` has ``doc_id``, ``lang``, ``leaf`` (see ``leaf_digest``) and ``version``,
    the digest of the document as it is found now, the same where nothing changed.
    Returns ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof_sha256``
    (digest of all siblings from the leaf to the root), ``folded_root`` (root of the tree
    with this one version in it) and ``verified`` (that root is the dataset's).  Documents
    without a language have a tree of their own, the first; those without an id come first,
    and equal ids follow their digests.  An empty table gives an empty result.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "merkle")
    node_rows, block = "tree string, place long, node string", F.shiftright("place", span).alias("block")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    def raised(leaves: DataFrame, name: str) -> list[DataFrame]:
        """Leaves, the tops of their blocks, the tops of those, until each tree has one."""
        built = [written(leaves, f"{name}-0")]
        while built[-1].agg(F.max("place")).first()[0]:
            tops = built[-1].select("tree", "place", "node").groupBy("tree", block).applyInPandas(
                lambda key, rows: _tops(key, rows, span), node_rows)
            built.append(written(tops, f"{name}-{len(built)}"))
        return built

    def paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
        """From the paths of the last round's nodes to those of the first one's."""
        for nodes in rounds[-2::-1]:
            above = (nodes.select("tree", "place", "node").groupBy("tree", block)
                     .cogroup(above.groupBy("tree", "place"))
                     .applyInPandas(lambda key, rows, top: _with_path(key, rows, top, span),
                                    "tree string, place long, path array<string>"))
        return above

    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    leaves = documents.select("doc_id", tree, F.col("leaf").alias("node"), "version")
    languages = raised(with_places(leaves, "tree", ["doc_id", "node", "version"], "place"), "language")
    subroots = languages[-1].select(F.lit(_FOREST).alias("forest"), "tree", "node")
    forest = raised(with_places(subroots, "forest", ["tree"], "place").select(
        F.col("forest").alias("tree"), "place", "node", F.col("tree").alias("language")), "forest")

    start = F.lit(0).cast("long").alias("place")
    top = forest[-1].select("tree", start, F.array().cast("array<string>").alias("path"))
    to_root = (paths(forest, top).drop("tree").join(forest[0], "place")
               .select(F.col("language").alias("tree"), start, "path"))
    proofs = languages[0].groupBy("tree", block).cogroup(
        paths(languages[1:], to_root).groupBy("tree", "place")).applyInPandas(
            lambda key, rows, top: _proofs(key, rows, top, span),
            "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string")
    roots = subroots.select("tree", F.col("node").alias("subroot"), forest[-1].select("node").scalar().alias("root"))
    return proofs.join(roots, "tree").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
