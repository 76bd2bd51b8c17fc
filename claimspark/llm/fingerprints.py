"""Fingerprints of documents that follow edit distance: ordered minwise hashing (Order MinHash).

A text is a line of words, each read together with the two after it. The
n-th occurrence of the same three words counts as an item of its own. Every
item falls into one of 64 slots by its hash; each slot keeps its two items
of least hash, in the order in which they stand in the text, and hashes the
pair. Moving passages changes that order, so two texts share a slot's value
only if they share words and their order. Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A number holds a hash above and a place in the text in its lowest bits, which suffice for the longest string.
PLACE_BITS = 31
SLOT_SHIFT = 58
ROWS_TOGETHER = 500
MOST_RANGES = 10_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _runs(values: Column, shift: int) -> Column:
    """Places in a sorted array where the part of its numbers above ``shift`` bits changes."""

    def changes(i: Column) -> Column:
        before = values[F.greatest(i - 1, F.lit(0))]
        return (i == 0) | (F.shiftright(values[i], shift) != F.shiftright(before, shift))

    return F.filter(F.sequence(F.lit(0), F.size(values) - 1), changes)


def slots(text: Column) -> Column:
    """The fingerprint as an array of at most 64 numbers, one for each slot that isn't empty.

    Null, empty and blank texts have one in which only the end of the text
    stands, so they are alike.
    """
    place = (1 << PLACE_BITS) - 1
    words = F.transform(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: F.xxhash64(w))
    ended = F.concat(words, F.array(F.lit(0).cast("long"), F.lit(0).cast("long")))

    def keyed(value: Column, at: Column) -> Column:
        return value.bitwiseAND(F.lit(~place)).bitwiseOR(at.cast("long").bitwiseAND(F.lit(place)))

    items = _with(ended, lambda w: F.sort_array(F.transform(
        F.slice(w, 3, F.size(w) - 2), lambda c, i: keyed(F.xxhash64(w[i], w[i + 1], c), i))))

    def numbered(s: Column) -> Column:
        """Each item hashed with the number of its equals before it."""
        return _with(F.concat(_runs(s, PLACE_BITS), F.array(F.size(s))), lambda starts: F.flatten(F.transform(
            F.slice(starts, 1, F.size(starts) - 1),
            lambda a, r: F.transform(F.slice(s, a + 1, starts[r + 1] - a),
                                     lambda v, n: keyed(F.xxhash64(F.shiftright(v, PLACE_BITS), n), v)))))

    def paired(t: Column) -> Column:
        def pair(a: Column) -> Column:
            first, second = t[a], F.when(a + 1 < F.size(t), t[F.least(a + 1, F.size(t) - 1)])
            both = F.shiftright(second, SLOT_SHIFT) == F.shiftright(first, SLOT_SHIFT)
            x, y = F.shiftright(first, PLACE_BITS), F.shiftright(second, PLACE_BITS)
            told = F.when(~F.coalesce(both, F.lit(False)), F.xxhash64(x)) \
                .when(first.bitwiseAND(F.lit(place)) < second.bitwiseAND(F.lit(place)), F.xxhash64(x, y)) \
                .otherwise(F.xxhash64(y, x))
            slot = F.shiftright(first, SLOT_SHIFT) + 32
            return F.shiftleft(slot, 26).bitwiseOR(F.shiftrightunsigned(told, 38))
        return F.transform(_runs(t, SLOT_SHIFT), pair)

    return _with(_with(items, lambda s: F.sort_array(numbered(s))), paired)


def written(values: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each slot."""
    return F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the slots filled in either fingerprint that agree, from 0 to 1."""
    slots_of_a, slots_of_b = (F.transform(x, lambda v: F.shiftright(v, 26)) for x in (a, b))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots_of_a, slots_of_b))


def with_next(docs: DataFrame, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``(doc_id, text)`` with the ``next_text`` and, from what ``use`` adds as ``own``, the ``next_own``.

    The next document is that with the next higher id, and the first one
    after the last. Documents are dealt into ranges of ids that hold about
    as many rows each; only the first row of each range is looked up from
    outside it. ``use`` must work row by row.
    """
    n = min(MOST_RANGES, docs.count() // ROWS_TOGETHER + 1)
    edges = docs.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] if n > 1 else []
    bounds = F.array(*(F.lit(e) for e in sorted(set(edges or []))))
    ranged = docs.withColumn("range", F.size(F.filter(bounds, lambda e: e <= F.col("doc_id"))) if n > 1 else F.lit(0))
    # One row for each range, of which there are at most MOST_RANGES.
    heads = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    line = Window.orderBy("range")
    before = heads.withColumn("before", F.coalesce(F.lag("range").over(line), F.max("range").over(
        line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    first = docs.join(F.broadcast(before), "doc_id").groupBy("before").agg(F.min("text").alias("text"))
    following = use(first.withColumn("next_text", F.lit(None).cast("string"))) \
        .select(F.col("before").alias("range"), F.col("text").alias("head_text"), F.col("own").alias("head_own"))
    order = Window.partitionBy("range").orderBy("doc_id", "text")
    last = F.lead("doc_id").over(order).isNull()
    joined = ranged.withColumn("last", last).withColumn("next_text", F.lead("text").over(order)) \
        .join(following, "range", "left").withColumn("next_text", F.when(F.col("last"), F.col("head_text")).otherwise(F.col("next_text")))
    return use(joined.drop("head_text")).withColumn("next_own", F.lead("own").over(order)) \
        .withColumn("next_own", F.when(F.col("last"), F.col("head_own")).otherwise(F.col("next_own"))) \
        .drop("head_own", "last", "range")


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, and how alike they are.

    In the edited text, the last half of the characters is replaced by the
    first as many of the next document. Null texts count as empty.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))

    def marked(rows: DataFrame) -> DataFrame:
        text = rows.withColumn("edited", F.coalesce(edited, F.lit("")))
        return text.withColumns({"own": slots(F.col("text")), "other": slots(F.col("edited")),
                                 "n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)}) \
            .drop("edited", "next_text")

    found = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), marked)
    return found.select("doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
                        written(F.col("other")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("other")).alias("near_edited"),
                        likeness(F.col("own"), F.col("next_own")).alias("near_next"))
