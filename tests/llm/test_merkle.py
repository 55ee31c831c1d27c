"""The Merkle manifest equals one computed over whole lists in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stowage.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, node string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value: object) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row: tuple, more: int = 0) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return digest(*map(field, [doc_id, source, lang, None if n_chars is None else n_chars + more, text]))


def top_and_siblings(nodes: list[str], place: int) -> tuple[str, list[str]]:
    """Top of a tree, and what stands beside the way from ``place`` to it."""
    siblings = []
    while len(nodes) > 1:
        pair = nodes[place // 2 * 2:place // 2 * 2 + 2]
        siblings += pair[1 - place % 2:2 - place % 2]
        nodes, place = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], place // 2
    return nodes[0], siblings


@pytest.mark.parametrize("span", [2, 10])
def test_proofs_and_tampered_versions(spark, span):
    languages = ["en", None, "", "é", "one"]
    rows = [(k, "x" * k, languages[0 if k % 3 else k % 4], None if k % 5 else "web", None if k % 7 == 0 else k, "t", "n")
            for k in range(40)]
    rows += [(None, None, "en", None, None, "t", "n"), (900, "é", "one", "s", 1, "t", "n"), rows[3]]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    version = F.when(F.col("doc_id") % 2 == 0, merkle.leaf_digest(n_chars=F.col("n_chars") + 1))
    got = merkle.verify_versions(documents.select(
        "*", merkle.leaf_digest().alias("leaf"), F.coalesce(version, merkle.leaf_digest()).alias("version")), span).collect()

    trees = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0)):
        trees.setdefault(row[2], []).append(row)
    tops = [top_and_siblings([leaf(r) for r in tree], 0)[0] for tree in trees.values()]
    expected = []
    for number, tree in enumerate(trees.values()):
        root, higher = top_and_siblings(tops, number)
        for place, row in enumerate(tree):
            leaves = [leaf(r) for r in tree]
            subroot, siblings = top_and_siblings(leaves, place)
            changed = leaf(row, 1) if row[0] is not None and row[0] % 2 == 0 else leaves[place]
            edited = top_and_siblings([*leaves[:place], changed, *leaves[place + 1:]], 0)[0]
            folded = top_and_siblings([*tops[:number], edited, *tops[number + 1:]], 0)[0]
            expected.append((row[0], leaves[place], subroot, root, digest(*siblings, *higher), folded, folded == root))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_no_documents_and_one(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", merkle.leaf_digest())
    assert merkle.verify_versions(empty.withColumn("version", F.col("leaf"))).count() == 0
    one = spark.createDataFrame([(1, "a", "en", "s", 1, "t", "n")], SCHEMA).withColumn("leaf", merkle.leaf_digest())
    row = merkle.verify_versions(one.withColumn("version", F.col("leaf"))).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest() and row.verified
