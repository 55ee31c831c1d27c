"""Document fingerprints that tell which paragraphs of two versions differ.

A text is the set of digests of its paragraphs; long ones are cut at the first sentence
end after every hundred characters, so that texts of one paragraph compare well too.
The set goes into an invertible Bloom lookup sketch: each digest is added to one cell in
each of three rows, where a cell keeps a count and the exclusive or of its digests.

Subtracting two versions' sketches cell by cell cancels what they share.  Peeling then
recovers the rest: a cell with a single digest gives it away, taking it out of its other
cells opens more, and so on.

A fingerprint is the sketches of a text's digests in groups of at most about ``GROUP``,
dealt out by their highest bits.  The number of groups is a power of two, so the groups of
a longer text add up to those of a shorter one, and any two fingerprints compare without
their texts.  Where peeling gets stuck because too much differs, ``recover`` sketches the
digests of that group again with twice as many cells, and so on.

All of it is column expressions, and work grows with a text's length.  A digest is 64 bits
long: 16 that check the others, three times 12 that choose cells, and 12 that choose the group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"[^\n]{100,}?[.!?|](?=\s)|[^\n]+"
GROUP = 8
ROWS = (16, 28, 40)
MASKS = tuple((4 << retry) - 1 for retry in range(11))
DOUBLINGS = 12
# Digests that differ between two texts, with the side that has them.
FOUND = "array<struct<count:int,digest:bigint>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _bits(value: Column, shift: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, shift)


def _checked(value: Column) -> Column:
    """The value with its lowest 16 bits replaced by a check of the others."""
    upper = value.bitwiseAND(F.lit(~0xFFFF))
    return upper.bitwiseOR(F.xxhash64(upper).bitwiseAND(F.lit(0xFFFF)))


def digests(text: Column) -> Column:
    """Distinct digests of a text's pieces; null counts as empty, which has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: _checked(F.xxhash64(piece))))


def sketch(found: Column, mask: Column) -> Column:
    """Three rows of cells for an array of digests.

    A row has the ``shift`` of the bits that choose its cells, of which there are
    ``mask`` + 1; a cell has a ``count`` and the joined ``digest``.
    """
    def row(shift: Column) -> Column:
        def cell(number: Column) -> Column:
            own = F.filter(found, lambda d: _bits(d, shift).bitwiseAND(mask) == number)
            joined = F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))
            return F.struct(F.size(own).alias("count"), joined.alias("digest"))

        return F.struct(shift.alias("shift"), F.transform(F.sequence(F.lit(0).cast("long"), mask), cell).alias("cells"))

    return F.transform(F.array(*map(F.lit, ROWS)), row)


def _combine(a: Column, b: Column, sign: int) -> Column:
    def cell(x: Column, y: Column) -> Column:
        return F.struct((x["count"] + sign * y["count"]).alias("count"), x["digest"].bitwiseXOR(y["digest"]).alias("digest"))

    return F.zip_with(a, b, lambda x, y: F.struct(
        x["shift"].alias("shift"), F.zip_with(x["cells"], y["cells"], cell).alias("cells")))


def subtract(a: Column, b: Column) -> Column:
    """A sketch of what is in ``a`` only (counted up) and in ``b`` only (counted down)."""
    return _combine(a, b, -1)


def peel(rows: Column, mask: Column) -> Column:
    """The digests in a subtracted sketch, each with its ``count`` of 1 or -1, or null if peeling gets stuck."""
    state = F.struct(rows.alias("rows"), F.array().cast(FOUND).alias("found"), F.lit(True).alias("moving"))

    def pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (_checked(cell["digest"]) == cell["digest"])

    def step(now: Column, _: Column) -> Column:
        def without(taken: Column) -> Column:
            def rest(row: Column) -> Column:
                def remaining(cell: Column, number: Column) -> Column:
                    own = F.filter(taken, lambda p: _bits(p["digest"], row["shift"]).bitwiseAND(mask) == number)
                    return F.aggregate(own, cell, lambda a, p: F.struct(
                        (a["count"] - p["count"]).alias("count"),
                        a["digest"].bitwiseXOR(p["digest"]).alias("digest")))

                return F.struct(row["shift"].alias("shift"), F.transform(row["cells"], remaining).alias("cells"))

            return F.when(F.size(taken) > 0, F.struct(
                F.transform(now["rows"], rest).alias("rows"), F.concat(now["found"], taken).alias("found"),
                F.lit(True).alias("moving"))).otherwise(F.struct(
                    now["rows"].alias("rows"), now["found"].alias("found"), F.lit(False).alias("moving")))

        single = F.flatten(F.transform(now["rows"], lambda row: F.filter(row["cells"], pure)))
        return F.when(now["moving"], _let(F.array_distinct(single), without)).otherwise(now)

    def finish(end: Column) -> Column:
        clear = F.forall(end["rows"], lambda row: F.forall(
            row["cells"], lambda c: (c["count"] == 0) & (c["digest"] == 0)))
        return F.when(clear, end["found"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(3 * GROUP)), state, step, finish)


def _doublings(size: Column) -> Column:
    """How often the groups of a text with ``size`` digests double."""
    return F.least(F.lit(DOUBLINGS), F.greatest(F.lit(0), F.ceil(F.log2(size / GROUP)))).cast("int")


def _numbers(doublings: Column) -> Column:
    return F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), doublings) - 1)


def dealt(found: Column, doublings: Column) -> Column:
    """An array of digests as an array of groups.

    In sorted digests each group is a slice.  Its start is where its number comes first among
    all digests' numbers and one more of each group.
    """
    def sliced(ordered: Column) -> Column:
        def number(digest: Column) -> Column:
            high = F.shiftright(digest, 64 - DOUBLINGS) + (1 << DOUBLINGS - 1)
            return F.call_function("shiftright", high, DOUBLINGS - doublings).cast("int")

        def groups(marked: Column) -> Column:
            starts = F.transform(F.concat(_numbers(doublings), F.array(F.call_function("shiftleft", F.lit(1), doublings))),
                                 lambda n: (F.array_position(marked, n) - n).cast("int"))
            return _let(starts, lambda at: F.transform(_numbers(doublings), lambda n: F.slice(
                ordered, F.get(at, n), F.get(at, n + 1) - F.get(at, n))))

        return _let(F.array_sort(F.concat(F.transform(ordered, number), _numbers(doublings), F.array(
            F.call_function("shiftleft", F.lit(1), doublings)))), groups)

    return _let(F.array_sort(found), sliced)


def fingerprint(text: Column, found: Column) -> Column:
    """A digest of the whole text, the number of its pieces' digests and their grouped sketches.

    ``found`` is ``digests(text)``.  Equal texts have equal fingerprints; so do null and empty ones.
    """
    mask = F.lit(MASKS[0]).cast("long")
    return F.struct(F.xxhash64(F.coalesce(text, F.lit(""))).alias("text"), F.size(found).alias("size"),
                    F.transform(dealt(found, _doublings(F.size(found))), lambda own: sketch(own, mask)).alias("groups"))


def to_string(print_: Column) -> Column:
    """A fingerprint as a string to store."""
    cells = F.transform(F.flatten(F.flatten(F.transform(print_["groups"], lambda rows: rows["cells"]))),
                        lambda c: F.concat(c["count"].cast("string"), F.lit("."), F.hex(c["digest"])))
    return F.concat_ws("-", F.hex(print_["text"]), print_["size"].cast("string"), F.array_join(cells, "-"))


def from_string(stored: Column) -> Column:
    """The fingerprint that ``to_string`` made a string of."""
    def long(text: Column) -> Column:
        return F.conv(text, 16, -10).cast("long")

    def cell(text: Column) -> Column:
        return F.struct(F.substring_index(text, ".", 1).cast("int").alias("count"),
                        long(F.substring_index(text, ".", -1)).alias("digest"))

    def read(parts: Column) -> Column:
        width, size = MASKS[0] + 1, F.get(parts, F.lit(1)).cast("int")

        def rows(number: Column) -> Column:
            return F.array(*[F.struct(F.lit(shift).alias("shift"), F.transform(F.slice(
                parts, 3 + (number * len(ROWS) + row) * width, F.lit(width)), cell).alias("cells")) for row, shift in enumerate(ROWS)])

        return F.struct(long(F.get(parts, F.lit(0))).alias("text"), size.alias("size"),
                        F.transform(_numbers(_doublings(size)), rows).alias("groups"))

    return _let(F.split(stored, "-"), read)


def compare(a: Column, b: Column) -> Column:
    """What differs between two fingerprints, without their texts.

    One entry per group of the shorter text: its digests in ``a`` only (``count`` 1) or in
    ``b`` only (-1), or null if too many differ for the fingerprints to tell.
    """
    def folded(print_: Column, doublings: Column) -> Column:
        def add(number: Column) -> Column:
            parts = F.call_function("shiftleft", F.lit(1), _doublings(print_["size"]) - doublings)
            others = F.slice(print_["groups"], number * parts + 2, parts - 1)
            return F.aggregate(others, F.get(print_["groups"], number * parts), lambda x, y: _combine(x, y, 1))

        return F.when(_doublings(print_["size"]) == doublings, print_["groups"]).otherwise(F.transform(_numbers(doublings), add))

    mask = F.lit(MASKS[0]).cast("long")
    return _let(_doublings(F.least(a["size"], b["size"])), lambda doublings: F.zip_with(
        folded(a, doublings), folded(b, doublings), lambda x, y: peel(subtract(x, y), mask)))


def recover(compared: Column, a: Column, b: Column) -> Column:
    """All digests that are in just one of two texts, each with its side as in ``compare``.

    ``compared`` is that of the fingerprints; ``a`` and ``b`` are the texts' digests, which are
    sketched again, with more cells, where ``compared`` has null.  Digests that no size tells
    apart, which takes equal bits in all three rows, count as differing.
    """
    masks = F.array(*[F.lit(mask).cast("long") for mask in MASKS[1:]])

    def again(x: Column, y: Column) -> Column:
        def attempt(known: Column, mask: Column) -> Column:
            return F.when(known.isNotNull(), known).otherwise(peel(subtract(sketch(x, mask), sketch(y, mask)), mask))

        def all_of(own: Column, side: int) -> Column:
            return F.transform(own, lambda d: F.struct(F.lit(side).alias("count"), d.alias("digest")))

        return F.coalesce(F.aggregate(masks, F.lit(None).cast(FOUND), attempt), F.concat(all_of(x, 1), all_of(y, -1)))

    def rest(stuck: Column) -> Column:
        finest = _doublings(F.greatest(F.size(a), F.size(b)))
        parts = F.call_function("shiftleft", F.lit(1), finest - _doublings(F.least(F.size(a), F.size(b))))
        numbers = F.flatten(F.transform(stuck, lambda n: F.sequence(n * parts, n * parts + parts - 1)))
        return _let(F.struct(dealt(a, finest).alias("a"), dealt(b, finest).alias("b")), lambda groups: F.flatten(
            F.transform(numbers, lambda n: again(F.get(groups["a"], n), F.get(groups["b"], n)))))

    stuck = F.filter(F.sequence(F.lit(0), F.size(compared) - 1), lambda n: F.get(compared, n).isNull())
    known = F.flatten(F.filter(compared, lambda found: found.isNotNull()))
    return _let(stuck, lambda s: F.when(F.size(s) == 0, known).otherwise(F.concat(known, rest(s))))


def likeness(differing: Column, size_a: Column, size_b: Column) -> Column:
    """Share of two texts' digests that both have, 0 to 1.  Two texts without any are alike."""
    both, apart = size_a + size_b, F.size(differing)
    return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))


def compare_versions(versions: DataFrame, columns: dict[str, str], base: str = "text") -> DataFrame:
    """Compare ``base`` with other text columns by fingerprint; ``columns`` maps those to new names.

    A new column holds ``likeness`` and the ``differing`` digests, with count 1 if only
    ``base`` has them and -1 if only the other text does.  ``fingerprints`` is a struct of all
    texts' fingerprints by column name.  The caller's other columns stay as they are.
    """
    texts = (base, *columns)
    rows = versions.select(F.struct("*").alias("row"), F.struct(*[digests(F.col(c)).alias(c) for c in texts]).alias("found"))
    rows = rows.withColumn("prints", F.struct(*[
        fingerprint(F.col("row")[c], F.col("found")[c]).alias(c) for c in texts]))
    rows = rows.withColumn("compared", F.struct(*[
        compare(F.col("prints")[base], F.col("prints")[c]).alias(c) for c in columns]))
    rows = rows.withColumn("differing", F.struct(*[
        recover(F.col("compared")[c], F.col("found")[base], F.col("found")[c]).alias(c) for c in columns]))

    def size(name: str) -> Column:
        return F.col("prints")[name]["size"]

    return rows.select("row.*", *[F.struct(
        likeness(F.col("differing")[c], size(base), size(c)).alias("likeness"),
        F.col("differing")[c].alias("differing")).alias(new) for c, new in columns.items()], F.col("prints").alias("fingerprints"))
