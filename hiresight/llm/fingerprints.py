"""Document fingerprints that tell two versions apart: invertible Bloom lookup sketches of paragraphs.

Each distinct line of a text becomes a 64-bit key that carries its own check bits. A key is added (by
exclusive or) to one cell in each of three rows. Subtracting the sketches of two versions leaves only the
keys in which they differ. A cell that holds a single key is recognised by the check bits; taking it out
of its other cells frees further ones, and so on until the sketch is empty and all differing paragraphs
are known. If that fails, the keys are split over several sketches and tried again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.scratch import saved

ROWS, WIDTH_BITS = 3, 3
_WIDTH = 1 << WIDTH_BITS
CELLS = ROWS * _WIDTH
PEEL_ROUNDS = 8


def paragraph_keys(text: Column) -> Column:
    """One key for each distinct line: 48 bits of its hash and 16 bits that check them."""
    return F.array_distinct(F.transform(F.split(text, "\n"), lambda line: _with_check(F.shiftrightunsigned(F.xxhash64(line), 16))))


def _with_check(digest: Column) -> Column:
    return F.shiftleft(digest, 16).bitwiseOR(F.xxhash64(digest).bitwiseAND(0xFFFF))


def _cell(key: Column, row: int) -> Column:
    """The cell of ``key`` in a row, from bits that no other row uses."""
    return F.shiftrightunsigned(key, 20 + WIDTH_BITS * row).bitwiseAND(_WIDTH - 1).cast("int") + row * _WIDTH


def _xor(values: Column, start: Column) -> Column:
    return F.aggregate(values, start, lambda a, b: a.bitwiseXOR(b))


def _add(cells: Column, keys: Column) -> Column:
    """``cells`` with ``keys`` added or, which is the same, taken out."""
    def held(cell: Column, i: Column) -> Column:
        return _xor(F.filter(keys, lambda k: (_cell(k, 0) == i) | (_cell(k, 1) == i) | (_cell(k, 2) == i)), cell)
    return F.transform(cells, held)


def sketch(keys: Column) -> Column:
    """The cells of a set of keys."""
    return _add(F.array_repeat(F.lit(0).cast("bigint"), CELLS), keys)


def subtract(a: Column, b: Column) -> Column:
    """The sketch of the keys that are in one of two sets only."""
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column) -> Column:
    """The keys that a sketch holds, or null if they can't all be recovered."""
    def single(key: Column, i: Column) -> Column:
        here = (_cell(key, 0) == i) | (_cell(key, 1) == i) | (_cell(key, 2) == i)
        return F.when((key != 0) & here & (_with_check(F.shiftrightunsigned(key, 16)) == key), key)

    def step(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.filter(F.transform(state["cells"], single), lambda k: k.isNotNull()))
        # A one-element array binds the keys found, which are then looked up for each cell.
        after = F.transform(F.array(found), lambda keys: F.struct(
            _add(state["cells"], keys).alias("cells"), F.concat(state["found"], keys).alias("found")))[0]
        return F.when(F.exists(state["cells"], lambda c: c != 0), after).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, step,
                       lambda s: F.when(~F.exists(s["cells"], lambda c: c != 0), s["found"]))


def _peel_renewed(salt: Column) -> Column:
    """The keys that only one of ``old`` and ``new`` holds, from a sketch whose cells depend on ``salt``.

    With the same cells every time, two keys that share all of them would never be told apart.
    """
    def renewed(key: Column) -> Column:
        return _with_check(F.shiftrightunsigned(F.xxhash64(key, salt), 16))
    found = peel(sketch(F.transform(F.concat("old", "new"), renewed)))
    # A one-element array binds the renewed keys found, which are then looked up for each key.
    return F.transform(F.array(found), lambda some: F.when(some.isNotNull(), F.filter(
        F.array_union("old", "new"), lambda key: F.array_contains(some, renewed(key)))))[0]


def find_differences(pairs: DataFrame, key: list[str]) -> DataFrame:
    """``key, paragraph, added``: one row for each paragraph that only one of two versions has.

    ``pairs`` has ``key``, the ``cells`` of the subtracted sketches, and ``old`` and ``new``, the paragraph keys
    of both versions. ``paragraph`` is such a key; ``added`` is true if the new version has it. Pairs without
    a difference give no row; repeated pairs repeat their rows. What does not peel is dealt to more sketches
    of a few keys each, by other bits every time, until everything does.
    """
    tried = saved(pairs.select(*key, "old", "new", peel(F.col("cells")).alias("found")), "differences")
    peeled, attempt = [tried], 0
    while not (left := tried.where("found is null")).isEmpty():
        attempt += 1
        salt = F.lit(attempt)
        parts = F.greatest(F.lit(2), F.ceil((F.size("old") + F.size("new")) / 6))
        both = F.concat(F.transform("old", lambda k: F.struct(k.alias("k"), F.lit(False).alias("added"))),
                        F.transform("new", lambda k: F.struct(k.alias("k"), F.lit(True).alias("added"))))
        # Each pair is numbered before its keys become rows.
        numbered = left.select(*key, F.monotonically_increasing_id().alias("_from"), parts.alias("_parts"), both.alias("_keys"))
        spread = numbered.select(*key, "_from", "_parts", F.inline("_keys"))
        dealt = spread.groupBy(*key, "_from", F.pmod(F.xxhash64("k", salt), F.col("_parts")).alias("_part")).agg(
            F.collect_list(F.when(~F.col("added"), F.col("k"))).alias("old"), F.collect_list(F.when(F.col("added"), F.col("k"))).alias("new"))

        tried = saved(dealt.select(*key, "old", "new", _peel_renewed(salt).alias("found")), "differences")
        peeled.append(tried)
    rows = reduce(DataFrame.unionByName, peeled).select(*key, "new", F.explode("found").alias("paragraph"))
    return rows.select(*key, "paragraph", F.array_contains("new", F.col("paragraph")).alias("added"))


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``next_text``, the text of the row with the next smaller key.

    After the last row comes the first; null keys come last, and null texts stay null. Repeated rows follow
    each other; an empty table stays empty. Rows are exchanged once, by ranges of keys;
    the first row of each range is also sent to the range before it.
    """
    spark, rows = docs.sparkSession, docs.select(key, text)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    place = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"), lambda c: c < F.col(key)))
    placed = rows.withColumn("_range", place)
    heads = [tuple(r) for r in placed.groupBy("_range").agg(F.max(key)).orderBy(F.desc("_range")).collect()]
    # One row for each range.
    sent = spark.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads) if head is not None],
                                 f"{key} bigint, _also int")
    both = placed.join(F.broadcast(sent), key, "left").select(
        key, text, F.explode(F.array_compact(F.array(F.struct("_range", F.lit(0).alias("_guest")),
                                                     F.when(F.col("_also").isNotNull(), F.struct(F.col("_also").alias("_range"), F.lit(1).alias("_guest")))))).alias("_to"))
    order = Window.partitionBy("_to._range").orderBy("_to._guest", F.col(key).desc_nulls_last(), text)
    return both.withColumn("next_text", F.lead(text).over(order)).where("_to._guest = 0").drop("_to")
