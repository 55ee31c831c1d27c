"""Attribute values: JSON objects whose values are a union type.

Workspace and entity attributes arrive as JSON text.  Each top-level value is
null, a number, a boolean, a string, a list nested to any depth, an object, or
a typed list ``{"itemsType": ..., "items": [...]}``.  Values are parsed once
into Spark's VARIANT type and inspected with built-in variant functions, so the
work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.paths import SCHEME

TAGS_KEY = "tag:tags"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_attributes(c) -> Column:
    """JSON text -> VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(c))


def attribute_map(c) -> Column:
    """JSON object text -> ``map<string, variant>``, keys in original order.

    Keys differing only in case stay separate keys.  Text that is not a JSON
    object fails the job: files that it names would otherwise look unused.
    """
    return F.from_json(_col(c), "map<string,variant>", {"mode": "FAILFAST"})


def attribute_text_map(c) -> Column:
    """JSON object text -> ``map<string, string>``.

    Strings map to themselves, null to NULL, and every other value to its
    compact JSON text with keys in their original order.
    """
    return F.from_json(_col(c), "map<string,string>")


def is_json_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def variant_kind(v) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    s = F.schema_of_variant(_col(v))
    return (F.when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def is_string(v) -> Column:
    return F.schema_of_variant(_col(v)) == "STRING"


def as_string(v) -> Column:
    return F.try_variant_get(_col(v), "$", "string")


def as_list(v) -> Column:
    """The elements of a list value, or NULL when the value is not a list."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def _unnest_once(a: Column) -> Column:
    return F.flatten(F.transform(a, lambda x: F.coalesce(as_list(x), F.array(x))))


def _has_list(a: Column) -> Column:
    return F.exists(a, lambda x: as_list(x).isNotNull())


def with_list_leaves(df: DataFrame, value: str, out: str = "leaves") -> DataFrame:
    """Add ``out``: leaves of the list in column ``value``, NULL for non-lists.

    Leaves are the non-list values at any depth, in depth-first, left-to-right
    order; objects count as leaves and are not entered.  A fold opens one level of
    lists after another.  A value has at most as many levels as opening brackets;
    once no list is left, the remaining steps change nothing.
    """
    def fold(text: Column) -> Column:
        levels = F.length(text) - F.length(F.replace(text, F.lit("["), F.lit("")))
        start = F.struct(as_list(value).alias("items"), _has_list(as_list(value)).alias("nested"))

        def step(now: Column, _: Column) -> Column:
            opened = F.transform(F.array(_unnest_once(now["items"])), lambda items: F.struct(
                items.alias("items"), _has_list(items).alias("nested")))[0]
            return F.when(now["nested"], opened).otherwise(now)

        return F.aggregate(F.sequence(F.lit(1), levels), start, step, lambda end: end["items"])

    leaves = F.transform(F.array(F.to_json(F.col(value))), fold)[0]
    return df.withColumn(out, F.when(as_list(value).isNotNull(), leaves))


def string_items(items) -> Column:
    """The string elements of an ``array<variant>``, as strings, in order."""
    return F.transform(F.filter(_col(items), is_string), as_string)


def storage_uris(strings) -> Column:
    """Keep the strings that start with exactly ``gs://``."""
    return F.filter(_col(strings), lambda s: s.startswith(SCHEME))


def items_type(v) -> Column:
    return F.try_variant_get(_col(v), "$.itemsType", "string")


def typed_items(v) -> Column:
    return F.try_variant_get(_col(v), "$.items", "array<variant>")


def value_uris(v, leaves=None) -> Column:
    """Storage URIs a single attribute value names, in order, repeats kept.

    * a string yields itself;
    * a list yields every string leaf at any depth (objects inside skipped);
      ``leaves`` is the column made by ``with_list_leaves`` for ``v``;
    * a typed list with ``itemsType`` ``AttributeValue`` yields the strings
      directly in ``items`` (nested lists skipped);
    * null, numbers, booleans, ``EntityReference`` lists and untyped objects
      yield nothing;
    * any other ``itemsType`` fails the job: skipping it could let files in use
      be nominated for removal.
    """
    v = _col(v)
    kind = F.schema_of_variant(v)
    itype = F.when(kind.startswith("OBJECT"), items_type(v))
    empty = F.array().cast("array<string>")
    strings = (
        F.when(kind == "STRING", F.array(as_string(v)))
        .when(kind.startswith("ARRAY"),
              string_items(_col(leaves)) if leaves is not None else empty)
        .when(itype == "AttributeValue", string_items(typed_items(v)))
        .when(itype.isNull() | (itype == "EntityReference"), empty)
        .otherwise(F.raise_error(F.concat(F.lit("unknown itemsType: "), itype)))
    )
    return storage_uris(strings)


def direct_uri(v) -> Column:
    """The value itself when it is a string starting with ``gs://``, else NULL."""
    v = _col(v)
    s = F.when(is_string(v), as_string(v))
    return F.when(s.startswith(SCHEME), s)


def tags(attributes_variant) -> Column:
    """Strings in ``items`` of the ``tag:tags`` value, in order; [] when absent."""
    items = F.try_variant_get(_col(attributes_variant), f"$['{TAGS_KEY}'].items",
                              "array<variant>")
    return F.coalesce(string_items(items), F.array().cast("array<string>"))


def entity_links(v) -> Column:
    """``struct(type, name)`` targets a value links to.

    A link is an object with both ``entityType`` and ``entityName``, either the
    value itself or an item of an ``EntityReference`` typed list.
    """
    v = _col(v)

    def target(x):
        t = F.try_variant_get(x, "$.entityType", "string")
        n = F.try_variant_get(x, "$.entityName", "string")
        return F.when(t.isNotNull() & n.isNotNull(),
                      F.struct(t.alias("target_type"), n.alias("target_name")))

    kind = F.schema_of_variant(v)
    as_object = kind.startswith("OBJECT")
    direct = F.when(as_object, F.array(target(v)))
    listed = F.when(as_object & (items_type(v) == "EntityReference"),
                    F.transform(typed_items(v), target))
    both = F.concat(F.coalesce(direct, F.array()), F.coalesce(listed, F.array()))
    return F.filter(both, lambda s: s.isNotNull())
