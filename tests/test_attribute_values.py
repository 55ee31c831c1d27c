"""Attribute value rules against a plain-Python walker on generated JSON.

The generated attribute values are made up for the test: lists nested up to
eight levels, objects, typed lists, numbers, booleans, nulls and strings with
and without the storage scheme.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from stowage.operators import references as R

LEAF = st.one_of(st.none(), st.booleans(), st.integers(-5, 5),
                 st.sampled_from(["gs://b/1", "gs://b/2,x", " gs://b/3", "GS://b/4", "text",
                                  "gs://b/é"]),
                 st.just({"k": "gs://b/9"}))
VALUE = st.recursive(LEAF, lambda inner: st.lists(inner, max_size=3), max_leaves=12)
TYPED = st.builds(lambda items: {"itemsType": "AttributeValue", "items": items},
                  st.lists(VALUE, max_size=3))
ATTRS = st.dictionaries(st.sampled_from(["f", "F", "g", "sample"]), st.one_of(VALUE, TYPED),
                        max_size=3)


def leaves(v):
    if isinstance(v, list):
        for x in v:
            yield from leaves(x)
    else:
        yield v


def expected_uris(attrs, table_names):
    out = []
    for key, v in attrs.items():
        if key in table_names:
            continue
        if isinstance(v, str):
            found = [v]
        elif isinstance(v, list):
            found = [x for x in leaves(v) if isinstance(x, str)]
        elif isinstance(v, dict) and v.get("itemsType") == "AttributeValue":
            found = [x for x in v["items"] if isinstance(x, str)]
        else:
            found = []
        out += [(key, s) for s in found if s.startswith("gs://")]
    return sorted(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(ATTRS, min_size=1, max_size=6))
def test_entity_uris_match_python(spark, rows):
    data = [("n", "w", "sample", f"s{i}", json.dumps(a)) for i, a in enumerate(rows)]
    entities = spark.createDataFrame(data, "namespace string, workspace_name string, "
                                           "entity_type string, entity_name string, "
                                           "attributes string")
    got = {}
    for r in R.entity_attribute_references(entities).collect():
        got.setdefault(r.entity_name, []).append((r.attribute, r.path))
    for i, attrs in enumerate(rows):
        assert sorted(got.get(f"s{i}", [])) == expected_uris(attrs, {"sample"})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(VALUE, max_size=4), min_size=1, max_size=5))
def test_list_leaves_in_order(spark, lists):
    data = [("n", "w", "t", f"e{i}", json.dumps({"v": v})) for i, v in enumerate(lists)]
    entities = spark.createDataFrame(data, "namespace string, workspace_name string, "
                                           "entity_type string, entity_name string, "
                                           "attributes string")
    workspaces = spark.createDataFrame([], "namespace string, workspace_name string, "
                                           "bucket_name string, attributes string")
    got = {}
    for r in R.flatten_attribute_lists(workspaces, entities).collect():
        got.setdefault(r.entity_name, []).append((r.position, r.leaf_kind, r.leaf_text))
    for i, v in enumerate(lists):
        kinds = []
        for x in leaves(v):
            kind = ("null" if x is None else "boolean" if isinstance(x, bool)
                    else "number" if isinstance(x, int) else "string" if isinstance(x, str)
                    else "object")
            kinds.append((kind, x if isinstance(x, str) else None))
        assert [(k, t) for _, k, t in sorted(got.get(f"e{i}", []))] == kinds
