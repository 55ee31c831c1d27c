"""Decontamination, fingerprints and near-duplicates against brute force on texts made up here."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import decontamination, fingerprints, near_duplicates
from stowage.llm.components import connected_components
from stowage.llm.shingles import shingle_sets

WORDS = [a + b for a in ("ka", "to", "ri", "shu", "ne", "mo") for b in ("l", "n", "ra", "st", "mi", "ve", "ko", "x")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


def test_leaked_items_are_found_and_others_left_alone(spark):
    rng = random.Random(1)
    items = [(k, f"{prose(rng, rng.randrange(9, 40))}. {prose(rng, 7)}.") for k in range(60)] + [(60, None), (61, "")]
    documents = [(k, prose(rng, rng.randrange(1, 400)), k) for k in range(80)] + [(80, None, 0), (81, "", 0)]
    for k in range(0, 40, 2):
        text = f"{documents[k][1]} {items[k][1].upper()} {prose(rng, 100)}"
        documents[k] = (k, text, k)
    documents[41] = (41, f"{prose(rng, 30_000)} {items[41][1]} {items[42][1]}", 41)
    frame = spark.createDataFrame(documents, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, bench).collect()}
    assert got == {(k, k) for k in range(0, 40, 2)} | {(41, 41), (41, 42)}
    kept = decontamination.without_leaks(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in documents} - {k for k, _ in got}
    assert decontamination.find_leaks(frame, bench.limit(0)).count() == 0


def test_edited_and_cut_copies_of_items_are_found(spark):
    rng = random.Random(6)
    items, documents = [], []
    for k in range(30):
        body, end = prose(rng, 30), prose(rng, 1 + k % 8)
        items.append((k, f"{body}. {end}."))
        edited = f"{body}. changed {' '.join(end.split()[1:])}"
        documents += [(2 * k, f"{prose(rng, 50)} {edited} {prose(rng, 50)}"), (2 * k + 1, f"{prose(rng, 50)} {body}")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k // 2) for k in range(60)}


def test_answers_given_apart_must_be_repeated_too(spark):
    rng = random.Random(7)
    question, answer, other = (prose(rng, n) for n in (30, 6, 6))
    bench = spark.createDataFrame([(1, question, answer), (2, prose(rng, 20), None), (3, "?", "the")],
                                  "item_id long, text string, answer string")
    documents = spark.createDataFrame([(1, f"{question} {answer}"), (2, f"{question} {other}"), (3, f"the {answer}")],
                                      "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, bench).collect()] == [(1, 1)]


def test_block_pruning_loses_nothing():
    rng = random.Random(2)
    items = [(k, prose(rng, rng.randrange(3, 25))) for k in range(100)]
    holding: dict[str, int] = {}
    for _, text in items:
        for word in set(text.split()):
            holding[word] = holding.get(word, 0) + 1
    index = decontamination.ItemIndex.build(items, holding, 100, 14.0)
    texts = [prose(rng, rng.randrange(0, 200)).split() for _ in range(60)]
    for threshold in (0.3, 0.6, 0.9):
        found = {(t, start, item) for t, start, item, _ in index.search(texts, threshold)}
        wanted = set()
        for number, words in enumerate(texts):
            for start in range(0, max(len(words) - index.stride, 1), index.stride):
                scores = np.zeros(100)
                for term in {index.terms[w] for w in words[start:start + 2 * index.stride] if w in index.terms}:
                    part = slice(index.begins[term], index.begins[term + 1])
                    scores[index.item[part]] += index.impact[part]
                wanted |= {(number, start, int(k)) for k in np.flatnonzero(scores >= threshold)}
        assert found == wanted


def test_memory_of_a_search_follows_shared_terms():
    # Made-up items: many short ones, of which every text holds one.
    rng = random.Random(5)
    items = [(k, " ".join(f"w{rng.randrange(60_000)}" for _ in range(6))) for k in range(20_000)]
    holding = Counter(w for _, text in items for w in set(text.split()))
    index = decontamination.ItemIndex.build(items, holding, len(items), 6.0)
    texts = [[f"w{rng.randrange(60_000)}" for _ in range(2000)] + items[k][1].split() for k in range(0, 20_000, 400)]
    tracemalloc.start()
    found = {(owner, item) for owner, item, *_ in index.leaks(texts)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(n, k) for n, k in enumerate(range(0, 20_000, 400))}
    assert peak < 100_000_000


def test_fingerprints_tell_what_differs(spark):
    rng = random.Random(3)
    lines = [prose(rng, rng.randrange(1, 60)) + "." for _ in range(300)]
    pairs = [("", ""), (None, ""), ("a", None), ("a", "a"), ("\n\n", "x\n")]
    for _ in range(60):
        one = rng.choices(lines, k=rng.randrange(1, 80))
        other = [rng.choice(lines) if rng.random() < 0.3 else line for line in one]
        pairs.append(("\n".join(one), "\n".join(other)))
    frame = spark.createDataFrame([(k, *p) for k, p in enumerate(pairs)], "doc_id long, text string, other string")
    compared = fingerprints.compare_versions(frame, {"other": "near"})
    stored = {c: fingerprints.from_string(fingerprints.to_string(F.col(f"fingerprints.{c}"))) for c in ("text", "other")}
    compared = compared.withColumns({"stored": F.struct(*[p.alias(c) for c, p in stored.items()]), "digests": F.struct(*[
        fingerprints.digests(F.col(c)).alias(c) for c in ("text", "other")])})
    compared = compared.withColumn("known", fingerprints.compare(F.col("stored.text"), F.col("stored.other")))
    told = 0
    for row in compared.collect():
        a, b = (set(re.findall(fingerprints.PIECE, t or "")) for t in (row.text, row.other))
        assert row.near.likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        sides = {(1, d) for d in set(row.digests.text) - set(row.digests.other)}
        sides |= {(-1, d) for d in set(row.digests.other) - set(row.digests.text)}
        assert {tuple(d) for d in row.near.differing} == sides and len(row.near.differing) == len(sides)
        assert row.stored == row.fingerprints
        assert {tuple(d) for group in row.known if group is not None for d in group} <= sides
        told += None not in row.known
        assert (row.fingerprints.text == row.fingerprints.other) == ((row.text or "") == (row.other or ""))
    assert told > len(pairs) / 2


def test_fingerprints_of_long_texts_and_of_other_columns(spark):
    # Made-up texts: one of half a megabyte, with some paragraphs changed, and a short one.
    lines = [f"paragraph {k} of a long text" for k in range(18_000)]
    edited = [f"{line}, changed" if k % 900 == 0 else line for k, line in enumerate(lines)]
    frame = spark.createDataFrame([("\n".join(lines), "\n".join(edited), "short", 5)], "text string, b string, c string, found int")
    row = fingerprints.compare_versions(frame, {"b": "near", "c": "far"}).first()
    assert len(row.near.differing) == 40 and row.near.likeness == pytest.approx(17_980 / 18_020)
    assert len(row.far.differing) == 18_001 and row.far.likeness == 0 and row.found == 5
    assert fingerprints.compare_versions(frame.limit(0), {"b": "near"}).isEmpty()


def brute_components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 1_000_000), (5, 80, 2000)])
def test_near_duplicates_are_those_of_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 5000 if block > 2000 else 15)
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  TWO", 5: "one", 6: "two one"}
    for family in range(12):
        base = prose(rng, rng.choice((8, 12, 30, 90, 300))).split()
        for _ in range(rng.choice((2, 5, 25))):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 20))):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
            texts[len(texts) + 100 * family] = " ".join(words)
    rows = [(k, t, k % 3) for k, t in texts.items()]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = near_duplicates.near_duplicates(frame, size, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(texts, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_texts_that_share_a_passage_meet_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 20)
    family_edges = near_duplicates.family_edges

    def watched(percent, level):
        run = family_edges(percent, level)

        def bounded(batches):
            held = list(batches)
            groups = Counter(g for b in held for g in zip(b["band"].to_pylist(), b["part"].to_pylist(), strict=True))
            assert max(groups.values(), default=0) <= 80
            return run(iter(held))

        return bounded

    monkeypatch.setattr(near_duplicates, "family_edges", watched)
    rng = random.Random(8)
    passage = prose(rng, 90)
    texts = {k: f"{passage} {prose(rng, 22)}" for k in range(400)}
    texts |= {k + 1000: f"{texts[k]} more" for k in range(0, 400, 20)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicates(frame, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k % 1000 for k in texts}


def test_one_of_each_group_stays_when_ids_repeat(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (3, three), (4, two), (None, one), (None, one)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(spark, frame, "").collect()
    assert Counter(r.text for r in kept if r.doc_id is not None) == {one: 1, two: 1, three: 1}
    assert sum(r.doc_id is None for r in kept) == 2


def test_no_documents_no_duplicates(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 150)] + [(7, 7), (200, 199)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == ({k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 150)} | {199: 199, 200: 199})


def test_shingles_ignore_case_and_spacing():
    a, b, c = shingle_sets(["One two\tTHREE four", "one  TWO three\nfour ", "two one three four"], 3)
    assert a.tolist() == b.tolist() and len(a) == 2 and not set(a.tolist()) & set(c.tolist())
