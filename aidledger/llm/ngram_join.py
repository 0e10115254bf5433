"""Exact Jaccard join of documents over word n-grams, as a blocked sparse matrix product.

Documents are rows and n-grams columns of a sparse matrix; the product of the
matrix with itself counts the n-grams that two documents share.  Only blocks
that can hold a link are multiplied: two similar sets must share one of their
first few n-grams in any common order, and their sizes must be alike.  The order
puts the corpus's most frequent n-grams last, so passages that many documents
quote do not bring unlike documents together.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.components import components
from aidledger.llm.corpus import byte_slices, possibly_in, read_table, with_text_columns, written

# At most so many n-grams are known as frequent; they only change the order.
FREQUENT = 1 << 20
# Numbers of 64 bits in a sketch.  Each n-gram of a set flips one bit, so two sketches differ in no
# more bits than there are n-grams that only one of the sets has.
SKETCH = 8

_SKETCH = [f"sketch{i}" for i in range(SKETCH)]

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], "u8")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngram_set(text: str, size: int) -> np.ndarray:
    """Hashes of the distinct word n-grams of a text in ascending order; a shorter text is one n-gram."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    count = max(1, len(words) - size + 1)
    total = np.full(count, min(size, len(words)), "u8")
    for i in range(min(size, len(words))):
        total += hashes[i : i + count] * _FACTORS[i]
    return np.unique(mixed(total))


def sketch(grams: np.ndarray) -> list[int]:
    """The sketch of a set of n-grams."""
    flips = np.bincount((grams % np.uint64(64 * SKETCH)).astype("i8"), minlength=64 * SKETCH) & 1
    return np.packbits(flips.astype("u1")).view("i8").tolist()


def near(a: str, b: str, percent: int) -> Column:
    """Whether two sets may share enough by their sizes and sketches, in columns that end in ``a`` and ``b``."""
    own = reduce(add, [F.bit_count(F.col(s + a).bitwiseXOR(F.col(s + b))) for s in _SKETCH])
    return (100 + percent) * own <= (100 - percent) * (F.col("n" + a) + F.col("n" + b))


def enough_left(a: str, b: str, percent: int) -> Column:
    """Whether two sets may link if an n-gram is the first they share, in columns that end in ``a`` and ``b``.

    They share no more than what is left of either after the n-grams ``before``
    it.  Sets that link meet at the first one they share, so none is lost.
    """
    most = F.least(F.col("n" + a) - F.col("before" + a), F.col("n" + b) - F.col("before" + b))
    return (100 + percent) * most >= percent * (F.col("n" + a) + F.col("n" + b))


def frequent_ngrams(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """The most frequent n-grams of all documents, at most ``FREQUENT``.

    Each task keeps a summary of fixed size: when it is full, the count of the
    first n-gram that does not fit is taken from all.  So every n-gram frequent
    enough in a task is reported, and rare ones fall out.
    """

    def count(batches):
        kept, counts = np.zeros(0, "u8"), np.zeros(0, "i8")
        for batch in batches:
            for rows in byte_slices(batch.column(0)):
                texts = batch.column(0).slice(rows.start, len(rows)).to_pylist()
                grams, new = np.unique(np.concatenate([ngram_set(t or "", size) for t in texts]), return_counts=True)
                grams, new = grams[new > 1], new[new > 1]
                kept, place = np.unique(np.concatenate([kept, grams]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, new]), len(kept)).astype("i8")
                if len(kept) > FREQUENT:
                    counts = counts - np.partition(counts, -FREQUENT - 1)[-FREQUENT - 1]
                    kept, counts = kept[counts > 0], counts[counts > 0]
        often = counts >= 2
        yield pa.RecordBatch.from_arrays([pa.array(kept[often].view("i8")), pa.array(counts[often])], ["gram", "n"])

    counted = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").toPandas()
    return np.sort(top["gram"].to_numpy("i8").view("u8"))


def with_sets(docs: DataFrame, text: str, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``docs`` without texts, plus the size, a digest, the first n-grams and the sketch of each document's set."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    fields = [
        T.StructField("n", T.LongType()),
        T.StructField("digest_a", T.LongType()),
        T.StructField("digest_b", T.LongType()),
        T.StructField("first", T.ArrayType(T.LongType())),
        *[T.StructField(s, T.LongType()) for s in _SKETCH],
    ]

    def start():
        frequent = shared.value

        def work(texts):
            rows = []
            for text in texts:
                grams = ngram_set(text, size)
                # Sets that share percent % of their union share one of these, whatever the order.
                first = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                often = np.zeros(len(grams), bool)
                if len(frequent) and len(grams):
                    often = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
                # Places in the common order: frequent n-grams last.
                places = np.sort((grams >> np.uint64(2)) | (often.astype("u8") << np.uint64(62)))
                digests = [int(x.sum(dtype="u8").view("i8")) for x in (mixed(grams), mixed(grams * _FACTORS[1]))]
                rows.append((len(grams), *digests, places[:first].view("i8"), *sketch(grams)))
            return [list(column) for column in zip(*rows)]

        return work

    return with_text_columns(docs, text, fields, start, keep_text=False)


def possible(pairs: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets may share enough, judged by the first n-grams of both.

    Up to the place where the shorter list of first n-grams ends, all that the
    sets share is known; beyond it, they share at most what the smaller rest holds.
    """
    owners = possibly_in(owners, pairs.select(F.explode(F.array("a", "b")).alias("owner")), ["owner"])
    one, two = (owners.select(F.col("owner").alias(k), F.col("n").alias(f"n_{k}"), F.col("first").alias(f"first_{k}")) for k in "ab")
    both = pairs.join(one, "a").join(two, "b")
    both = both.withColumn("end", F.least(F.element_at("first_a", -1), F.element_at("first_b", -1)))
    rests = [F.col(f"n_{k}") - F.size(F.filter(f"first_{k}", lambda x: x <= F.col("end"))) for k in "ab"]
    most = F.size(F.array_intersect("first_a", "first_b")) + F.least(*rests)
    return both.where(100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b")


def overlaps(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose sets share ``percent`` % of their union.

    A task multiplies blocks of rows: it streams pairs with both rows of the
    sparse matrix, and counts the columns they share.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = possibly_in(docs, needed, ["id"]).dropDuplicates(["id"]).join(needed, "id", "left_semi")
    grams = [T.StructField("grams", T.BinaryType())]
    sets = with_text_columns(
        texts, "text", grams, lambda: lambda ts: [[ngram_set(t, size).tobytes() for t in ts]], keep_text=False
    )
    sets = written(sets, "ngram-rows")

    def multiply(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = []
            for i in range(len(batch)):
                x, y = (np.frombuffer(side[i].as_buffer(), "u8") for side in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, "bool"))

    one, two = (sets.select(F.col("id").alias(k), F.col("grams").alias(f"grams_{k}")) for k in "ab")
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "grams_a", "grams_b")
    return joined.mapInArrow(multiply, "a long, b long")


def alike_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the n-grams they share are ``percent`` % of all that
    either has; a component is all that links reach, named by its smallest key.
    Documents without words (or a key) link with nothing.  Equal sets are
    compared once.  Every link between different sets either is in the result or
    joins documents that other links already join.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = written(with_sets(docs, "text", size, percent, frequent_ngrams(docs, "text", size)), "ngram-sets")
    same = ["n", "digest_a", "digest_b"]
    owners = sets.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("owner"), *[F.any_value(c).alias(c) for c in ("first", *_SKETCH)]
    )
    owners = written(owners, "ngram-owners")

    # Who shares one of the first n-grams: each list has a head, which alike lists have in common.
    # 48 bits tell n-grams apart and leave zeros, which shuffles compress.
    lists = owners.select("owner", "n", F.posexplode("first").alias("before", "gram"))
    lists = lists.select(F.struct("owner", "n").alias("own"), "before", F.col("gram").bitwiseAND((1 << 48) - 1).alias("gram"))
    gram = Window.partitionBy("gram")
    head = F.min(F.struct(F.xxhash64("own.owner").alias("order"), "own")).over(gram)
    lists = lists.select("gram", "before", "own.*", head.alias("head"), F.count(F.lit(1)).over(gram).alias("members"))
    lists = lists.where("members > 1").select("gram", "before", "owner", "n", F.col("head.own.owner").alias("head"), F.col("head.own.n").alias("head_n"))
    lists = written(lists, "ngram-lists")

    def fits(n, m):
        return (F.least(n, m) * 100 >= F.greatest(n, m) * percent)

    def pair(x, y):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    # First every member against the head of its list.
    tried = lists.where((F.col("owner") != F.col("head")) & fits(F.col("n"), F.col("head_n")))
    tried = tried.select(*pair(F.col("owner"), F.col("head"))).distinct()
    for k in "ab":
        tried = tried.join(owners.select(F.col("owner").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("n", *_SKETCH)]), k)
    tried = written(tried.where(near("_a", "_b", percent)).select("a", "b"), "ngram-pairs")
    tried = written(possible(tried, owners, percent), "ngram-pairs")
    links = written(overlaps(tried, docs, size, percent), "ngram-links")
    groups = components(links)

    # Then all pairs of a list that the links so far leave in different components.
    placed = lists.join(groups.withColumnRenamed("node", "owner"), "owner", "left").select(
        "gram", "before", "owner", "n", F.coalesce("component", "owner").alias("component")
    )
    mixed_lists = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(mixed_lists.where("low != high").select("gram"), "gram")
    placed = written(placed.join(owners.select("owner", *_SKETCH), "owner"), "ngram-open")
    # Pairs are judged where they meet, so that only those likely to link are shuffled.
    other = placed.select("gram", *[F.col(c).alias(f"{c}_2") for c in placed.columns if c != "gram"])
    apart = (F.col("owner") < F.col("owner_2")) & (F.col("component") != F.col("component_2"))
    rest = placed.join(other, "gram").where(apart & enough_left("", "_2", percent) & near("", "_2", percent))
    rest = rest.select(*pair(F.col("owner"), F.col("owner_2"))).distinct().join(tried, ["a", "b"], "left_anti")
    rest = written(possible(written(rest, "ngram-pairs"), owners, percent), "ngram-pairs")
    if not rest.isEmpty():
        more = written(overlaps(rest, docs, size, percent), "ngram-links")
        groups = components(links.unionByName(more))

    named = owners.select(*same, "owner").join(groups.withColumnRenamed("node", "owner"), "owner", "left")
    named = named.select(*same, F.coalesce("component", "owner").alias("component"))
    return sets.join(named, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest key of each group of near copies."""
    groups = alike_groups(docs, key, size=size, percent=percent)
    gone = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents, to keep one of each or to weigh them."""
    return alike_groups(read_table(spark, root, "documents"))
