"""Removal of repeated and nearly repeated lines across documents, in DataFrame operations only.

A line's shingles are the stretches of ``SHINGLE`` characters that begin at each
of its characters.  MinHash signatures of these sets bring lines that may be
alike together, an exact Jaccard comparison decides, and of each group of linked
lines only the first occurrence in the corpus stays.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidledger.llm.components import components
from aidledger.llm.corpus import possibly_in, read_table, written

# Characters of a shingle.
SHINGLE = 5
# A signature is a square of minimal hashes with this many on a side.  A band takes one of
# each row, along a slope, so that two bands have one hash in common at most.  Of lines
# that share 80 % of their shingles, about 99 % meet.
SIDE = 5
SLOPES = 4
# Lines link if they share this many hundredths of their shingles.
PERCENT = 80

# Of the minimal hashes, so many must agree before two lines are compared exactly.  Lines
# that share 80 % of their shingles have fewer in common in 4 of 10,000 cases.
AGREEING = 13
# Bits kept of each minimal hash, so that a row of the signature is one number.
BITS = 12
# Numbers of 64 bits in a sketch.  Each shingle of a line flips one bit, so two sketches differ
# in no more bits than the lines have shingles of their own.
SKETCH = 16

# Room for line numbers below the document's number in an occurrence.
_LINES = 1 << 31


def characters(line: Column) -> Column:
    """The line with two bytes for each character, so that any place in it is found at once."""
    return F.encode(line, "UTF-16BE")


def places(chars: Column) -> Column:
    """Where the shingles begin; a line shorter than a shingle is one."""
    return F.sequence(F.lit(0), F.greatest(F.shiftright(F.length(chars), 1) - SHINGLE, F.lit(0)))


def shingle(chars: Column, place: Column) -> Column:
    """The hash of one shingle."""
    return F.hash(F.substr(chars, 2 * place + 1, F.lit(2 * SHINGLE)))


def shingles(chars: Column) -> Column:
    """The set of the line's shingles."""
    # A column's bytes are copied each time a function reads them; a lambda's variable holds them once.
    sets = F.transform(F.array(chars), lambda c: F.array_distinct(F.transform(places(c), lambda place: shingle(c, place))))
    return F.get(sets, F.lit(0))


def least(hashed: Column, row: int, column: int) -> Column:
    """The least of the hashes, in another order for each place in the signature.

    Turning the bits brings others to the front in each row, and flipping the
    leading ones puts other hashes first in each column.
    """
    turn = 32 * row // SIDE
    turned = F.shiftleft(hashed, turn).bitwiseOR(F.shiftrightunsigned(hashed, 32 - turn)) if turn else hashed
    return F.min(turned.bitwiseXOR(F.lit(column * ((1 << 32) // SIDE) - (1 << 31))))


def packed(minima: list[Column]) -> Column:
    """The last ``BITS`` bits of each minimal hash of a row, side by side in one number."""
    return reduce(add, [F.shiftleft(x.cast("long").bitwiseAND((1 << BITS) - 1), BITS * j) for j, x in enumerate(minima)])


def agreeing(rows: list[tuple[Column, Column]]) -> Column:
    """In how many places two signatures agree, given the packed rows of both."""
    return reduce(add, [SIDE - F.bit_count(unlike(x, y)) for x, y in rows])


def unlike(x: Column, y: Column) -> Column:
    """The highest bit of each place in which two packed rows differ."""
    low = sum(((1 << (BITS - 1)) - 1) << (BITS * j) for j in range(SIDE))
    high = sum(1 << (BITS * (j + 1) - 1) for j in range(SIDE))
    # Adding carries into the highest bit of a place wherever a lower one differs.
    differing = x.bitwiseXOR(y)
    carried = differing.bitwiseAND(F.lit(low)) + F.lit(low)
    return carried.bitwiseOR(differing).bitwiseAND(F.lit(high))


def band_places() -> list[list[int]]:
    """For each band, which place it takes of each row."""
    return [[(start + slope * i) % SIDE for i in range(SIDE)] for slope in range(SLOPES) for start in range(SIDE)]


def first_meet_in(band: Column, rows: list[tuple[Column, Column]]) -> Column:
    """Whether ``band`` is the number of the first band in which two signatures agree, given the packed rows of both."""
    # Each row's bits are moved by its number, so that all rows fit into one number.
    differing = reduce(add, [F.shiftright(unlike(x, y), i) for i, (x, y) in enumerate(rows)])
    masks = [sum(1 << (BITS * (j + 1) - 1 - i) for i, j in enumerate(places)) for places in band_places()]

    def first(d: Column) -> Column:
        return F.coalesce(*[F.when(d.bitwiseAND(F.lit(mask)) == 0, n) for n, mask in enumerate(masks)])

    # A lambda's variable is worked out once, not for every band.
    return F.exists(F.array(differing), lambda d: first(d) == band)


def sketches(texts: DataFrame) -> DataFrame:
    """For each ``line`` and its ``body``: the number ``n`` of its shingles and their sketch."""
    sets = texts.select("line", F.explode(shingles(characters(F.col("body")))).alias("shingle"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("shingle").bitwiseAND(63))
    word = F.shiftright("shingle", 6).bitwiseAND(SKETCH - 1)
    flips = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"sketch{i}") for i in range(SKETCH)]
    return sets.groupBy("line").agg(F.count("*").alias("n"), *flips)


def occurrence(key: Column, line: Column) -> Column:
    """One number for a line of a document, in the order of documents and then lines."""
    return (key.cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)") + line.cast("decimal(10,0)")).cast("decimal(38,0)")


def first_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id`` and ``kept``: for each document, the numbers of its lines that are the first of their group."""
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.trim("line") != "")
    # Equal lines are told by two hashes, 128 bits together; only their hashes are shuffled.
    names = ["hash", "other_hash"]
    hashed = lines.select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("other_hash"), "id", "at", "line")
    # Found apart from the signatures, since it would be compared again for every shingle there.
    firsts = hashed.groupBy(*names).agg(F.min(occurrence(F.col("id"), F.col("at"))).alias("first"))
    signed = hashed.select(*names, characters(F.col("line")).alias("chars"))
    signed = signed.select(*names, "chars", F.explode(places(F.col("chars"))).alias("place"))
    signed = signed.select(*names, shingle(F.col("chars"), F.col("place")).alias("shingle"))
    signed = signed.groupBy(*names).agg(*[least(F.col("shingle"), i, j).alias(f"least{i}_{j}") for i in range(SIDE) for j in range(SIDE)])
    # From here on a distinct line goes by its number in this table.
    signature = [packed([F.col(f"least{i}_{j}") for j in range(SIDE)]).alias(f"row{i}") for i in range(SIDE)]
    distinct = written(signed.join(firsts, names).select(F.monotonically_increasing_id().alias("line"), "first", *signature), "lines")

    def minimum(i: int, j: int) -> Column:
        return F.shiftright(f"row{i}", BITS * j).bitwiseAND((1 << BITS) - 1)

    bands = [F.xxhash64(*[minimum(i, j) for i, j in enumerate(places)]) for places in band_places()]
    # 44 bits tell the bands of a number apart and leave zeros, which shuffles compress.
    bands = [F.shiftrightunsigned(x, 20) * len(bands) + n for n, x in enumerate(bands)]
    bands = distinct.select("line", F.explode(F.array(*bands)).alias("band"))
    band = Window.partitionBy("band")
    bands = bands.select("line", "band", F.min("line").over(band).alias("low"), F.max("line").over(band).alias("high"))
    bands = written(bands.where("low != high").drop("high"), "line-bands")
    # Lines that meet no other need no comparison.
    met = written(bands.select("line").distinct(), "line-numbers")
    met = written(distinct.join(met, "line"), "line-signatures")

    # Compared with one line of each band first, most lines of crowded bands are linked.
    others = bands.where("line != low")
    pairs = others.select(F.col("low").alias("a"), F.col("line").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(met.select(F.col("line").alias(side), *[F.col(f"row{i}").alias(f"row{i}_{side}") for i in range(SIDE)]), side)
    rows = [(F.col(f"row{i}_a"), F.col(f"row{i}_b")) for i in range(SIDE)]
    same_places = agreeing(rows)
    pairs = written(pairs.where(same_places >= AGREEING).select("a", "b"), "line-pairs")
    linked = written(_alike(pairs, met, docs), "line-links")

    # Then all lines of a band are compared, but for those that links already join.
    joined = others.join(components(linked).withColumnRenamed("node", "line"), "line", "left")
    joined = joined.select("band", "line", F.coalesce("component", "line").alias("group"))
    mixed = joined.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    joined = written(joined.join(mixed.select("band"), "band").join(met.drop("first"), "line"), "line-groups")
    # Pairs are judged where they meet, so that only those likely to link are written.
    a, b = _sides(joined)
    apart = F.expr("line_a != line_b AND group_a != group_b") & (same_places >= AGREEING)
    close = a.join(b, (F.col("band_a") == F.col("band_b")) & apart, "left_semi").select(F.col("line_a").alias("line")).distinct()
    sketched = written(sketches(_texts(close, met, docs)), "line-sketches")
    a, b = _sides(joined.join(sketched, "line"))
    own = reduce(add, [F.bit_count(F.col(f"sketch{i}_a").bitwiseXOR(F.col(f"sketch{i}_b"))) for i in range(SKETCH)])
    likely = (100 + PERCENT) * own <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b"))
    # Lines that are alike meet in many bands; the first of them gives the pair.
    once = first_meet_in(F.col("band_a") % len(band_places()), rows)
    pairs = a.join(b, (F.col("band_a") == F.col("band_b")) & F.expr("line_a < line_b") & apart & likely & once)
    pairs = written(pairs.select(F.col("line_a").alias("a"), F.col("line_b").alias("b")), "line-pairs")
    linked = linked.union(_alike(pairs, met, docs))

    groups = components(linked).withColumnRenamed("node", "line")
    kept = distinct.select("line", "first").join(groups, "line", "left").groupBy(F.coalesce("component", "line").alias("group"))
    kept = kept.agg(F.min("first").alias("first")).select(*_place(F.col("first")))
    return kept.groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("kept"))


def _place(first: Column) -> tuple[Column, Column]:
    """The document ``id`` of an occurrence and the line's number ``at`` there."""
    return F.floor(first / _LINES).cast("long").alias("id"), F.pmod(first, F.lit(_LINES)).cast("int").alias("at")


def _sides(rows: DataFrame) -> list[DataFrame]:
    """The same rows twice, to be joined: their columns end in ``_a`` and in ``_b``."""
    return [rows.select(*[F.col(c).alias(f"{c}_{side}") for c in rows.columns]) for side in "ab"]


def _texts(wanted: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``line`` and ``body`` of each wanted line, read again where it first occurs."""
    wanted = written(lines.join(wanted, "line").select("line", *_place(F.col("first"))), "line-places")
    bodies = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "body"))
    bodies = possibly_in(bodies, wanted, ["id", "at"]).join(wanted, ["id", "at"])
    # Rows that share an id are copies of one document.
    return written(bodies.select("line", "body").dropDuplicates(["line"]), "line-texts")


def _alike(pairs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of lines that share enough of their shingles."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), lines, docs)
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("line").alias(side), F.col("body").alias(f"body_{side}")), side)
    # Rows made by inline keep the sets, where a filter would be given their expressions to compute again.
    sets = F.struct(shingles(characters(F.col("body_a"))).alias("x"), shingles(characters(F.col("body_b"))).alias("y"))
    both = pairs.select("a", "b", F.inline(F.array(sets)))
    # Of n and m shingles with s in common, s / (n + m - s) are shared.
    enough = (100 + PERCENT) * F.size(F.array_intersect("x", "y")) >= PERCENT * (F.size("x") + F.size("y"))
    return both.where(enough).select("a", "b")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first of each group of equal or nearly equal lines in the corpus.

    Blank lines stay.  Documents of which no line stays are dropped; those that
    had no text before, or have no id, stay as they are.  Rows that share an id
    are taken for copies of one document.
    """
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}  # no column can clash with the names used here
    kept = first_lines(docs, key, text)
    inner = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()], F.split(text, "\n").alias("lines"))
    joined = inner.join(kept, inner[names[key]] == kept["id"], "left")
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank = F.filter(numbers, lambda i: F.trim(F.get("lines", i)) == "")
    order = F.sort_array(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank))
    body = F.array_join(F.transform(order, lambda i: F.get("lines", i)), "\n")
    as_is = F.col(names[key]).isNull() | F.col(names[text]).isNull() | F.forall("lines", lambda x: F.trim(x) == "")
    return joined.where(as_is | F.col("kept").isNotNull()).select(
        *[(F.when(as_is, F.col(n)).otherwise(body) if c == text else F.col(n)).alias(c) for c, n in names.items()]
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has, and the numbers of those to keep when repeated lines go."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    written_lines = F.size(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""))
    counts = docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(written_lines).alias("n_lines"))
    kept = first_lines(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")
    return counts.join(kept, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("kept", F.array().cast("array<int>")).alias("kept_lines")
    ).withColumn("n_removed", F.col("n_lines") - F.size("kept_lines"))
