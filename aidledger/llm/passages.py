"""Passages that documents share, found by chaining common word runs and aligning the chains.

Every document is sampled into seeds: runs of ``SEED_WORDS`` words, chosen by
their content, so that a shared passage brings the same seeds.  Each seed is
joined with documents that hold it.  Seeds shared with the same document
that follow each other in both texts form a chain; gaps cost.  The words between
the seeds of a chain are aligned to tell passages with small changes from chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.contamination import words_of
from aidledger.llm.corpus import read_table, with_text_columns, written

SEED_WORDS = 5
# One seed at least begins in any stretch of so many words.
SEED_WINDOW = 16
# A passage has this many words at least, of which this share is alike in both texts.
PASSAGE_WORDS = 50
ALIKE = 0.8
# Seeds of a chain begin so many words apart at most, in either text.
LONGEST_GAP = 40
# Words known before and after a seed.  Changed words can destroy the seeds next to them,
# so a passage may begin this long before its first seed that is left.
AROUND = 32

_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])
_PASSAGES = pa.schema([("doc_id", pa.int64()), ("n_repeated", pa.int64()), ("passages", pa.list_(_SPAN))])


def seeds(text: str) -> tuple[bytes, list[int], list[int]]:
    """A text's words as one byte each, its seeds' hashes, and where they begin."""
    words = words_of(text)
    count = len(words) - SEED_WORDS + 1
    if count < 1:
        return b"", [], []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    runs = np.zeros(count, "u8")
    for i in range(SEED_WORDS):
        runs = (runs ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    if count <= SEED_WINDOW:
        starts = np.array([runs.argmin()])
    else:
        views = np.lib.stride_tricks.sliding_window_view(runs, SEED_WINDOW)
        starts = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    return hashes.astype("u1").tobytes(), runs[starts].view("i8").tolist(), starts.tolist()


def chain(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that rise in both texts, as positions in the given order; best first.

    A chain scores a seed for each match, less the words that the gap before it
    is longer in one text than in the other.  A match goes on from the best one
    that begins up to ``LONGEST_GAP`` words earlier in both texts.
    """
    if len(here) == 1:
        return [np.zeros(1, "i8")]
    order = np.lexsort((there, here)).tolist()
    here, there = here.tolist(), there.tolist()
    score, back = [1.0] * len(here), [-1] * len(here)
    first = 0
    for i, m in enumerate(order):
        while here[m] - here[order[first]] > LONGEST_GAP:
            first += 1
        # Of equal scores, the nearest match is gone on from.
        for before in reversed(order[first:i]):
            gap, other_gap = here[m] - here[before], there[m] - there[before]
            if gap > 0 and 0 < other_gap <= LONGEST_GAP:
                value = 1 + score[before] - 0.05 * abs(gap - other_gap)
                if value > score[m]:
                    score[m], back[m] = value, before
    chains, used = [], [False] * len(here)
    # Of equal scores, the chain that ends last comes first, as it reaches further.
    for m in np.lexsort((-np.arange(len(here)), -np.array(score))).tolist():
        found = []
        while m >= 0 and not used[m]:
            used[m] = True
            found.append(m)
            m = back[m]
        if found:
            chains.append(np.array(found[::-1]))
    return chains


def alike_words(x: bytes, y: bytes) -> int:
    """How many words two stretches have in common, in order."""
    return len(x) if x == y else sum(m.size for m in SequenceMatcher(None, x, y, False).get_matching_blocks())


def equal_start(x: bytes, y: bytes) -> int:
    """How many words at the start of both are equal."""
    most = min(len(x), len(y))
    differing = int.from_bytes(x[:most], "little") ^ int.from_bytes(y[:most], "little")
    return ((differing & -differing).bit_length() - 1) // 8 if differing else most


def reach(x: bytes, y: bytes) -> int:
    """How many words at the start of ``x`` are like the start of ``y``, to the last place where ``ALIKE`` holds.

    Changed, added or missing words are passed where two equal words follow.
    """
    i = j = best = equal_start(x, y)
    score = 0.0
    while score > -2:
        for a, b in ((1, 1), (1, 0), (0, 1), (2, 2)):
            two = x[i + a : i + a + 2]
            if len(two) == 2 and two == y[j + b : j + b + 2]:
                break
        else:
            break
        run = equal_start(x[i + a :], y[j + b :])
        i, j = i + a + run, j + b + run
        score += (1 - ALIKE) * run - ALIKE * max(a, b)
        if score > -1e-9:
            best, score = i, 0.0
    return best


def alike_parts(steps: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a chain, as first and last match, that are alike enough from end to end.

    ``steps`` has the equal words and the length of the stretch after each match but the last.
    """
    parts, open_parts = [], [(0, len(steps))]
    while open_parts:
        first, last = open_parts.pop()
        inner = steps[first:last]
        worst = min(range(len(inner)), key=lambda i: inner[i][0] / inner[i][1], default=0)
        # A stretch that is mostly different parts two passages, however long they are.
        if not inner or (
            2 * inner[worst][0] >= inner[worst][1]
            and sum(s for s, _ in inner) + SEED_WORDS >= ALIKE * (sum(n for _, n in inner) + SEED_WORDS)
        ):
            parts.append((first, last))
        else:
            open_parts += [(first, first + worst), (first + worst + 1, last)]
    return parts


def shared_stretches(here: np.ndarray, there: np.ndarray, words: bytes, around: list[bytes]) -> list[tuple[int, int]]:
    """Aligned chains between one document and one other, as word spans of the first.

    ``words`` is the whole first document, ``around`` the words near each match in the other.
    """
    spans = []
    all_own, all_other = here.tolist(), there.tolist()
    for found in chain(here, there):
        found = found.tolist()
        own, other = [all_own[m] for m in found], [all_other[m] for m in found]
        before = [around[m][: min(at, AROUND)] for m, at in zip(found, other)]
        after = [around[m][min(at, AROUND) :] for m, at in zip(found, other)]
        steps = []
        for i in range(len(own) - 1):
            length = other[i + 1] - other[i]
            between = after[i][:length]
            between += before[i + 1][len(before[i + 1]) - length + len(between) :]
            x = words[own[i] : own[i + 1]]
            steps.append((alike_words(x, between), max(len(x), length)))
        for first, last in alike_parts(steps) if steps else [(0, 0)]:
            start, end = own[first], own[last] + SEED_WORDS
            head = reach(words[max(0, start - AROUND) : start][::-1], before[first][::-1])
            tail = reach(words[end : end + AROUND], after[last][SEED_WORDS:])
            spans.append((start - head, end + tail))
    return spans


def document_passages(
    words: bytes, at: np.ndarray, other: np.ndarray, other_at: np.ndarray, around: list[bytes]
) -> list[tuple[int, int]]:
    """The long repeated passages of a document, from its matches with all others.

    Spans shared with different documents are joined where they touch.
    """
    # Matches arrive in any order; sorted, equal scores are settled alike in every run.
    order = np.lexsort((other_at, at, other))
    at, other, other_at, around = at[order], other[order], other_at[order], [around[i] for i in order.tolist()]
    edges = [0, *(np.flatnonzero(np.diff(other)) + 1).tolist(), len(other)]
    spans = [s for a, b in zip(edges, edges[1:]) for s in shared_stretches(at[a:b], other_at[a:b], words, around[a:b])]
    found: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return [s for s in found if s[1] - s[0] >= PASSAGE_WORDS]


def all_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of documents with long repeated passages, from rows of ``words`` and lists of matches."""
    for batch in batches:
        ids, words = batch.column("doc_id").to_pylist(), batch.column("words").to_pylist()
        lists = [batch.column(n) for n in ("at", "other", "other_at", "around")]
        edges = lists[0].offsets.to_pylist()
        rows = []
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            at, other, other_at = (x.values[a:b].to_numpy() for x in lists[:3])
            found = document_passages(words[i], at, other, other_at, lists[3].values[a:b].to_pylist())
            if found:
                passages = [{"first": x, "end": y} for x, y in found]
                rows.append({"doc_id": ids[i], "n_repeated": sum(y - x for x, y in found), "passages": passages})
        yield pa.RecordBatch.from_pylist(rows, _PASSAGES)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_repeated`` (words) and ``passages`` for documents that share long passages with others.

    Passages are spans of word positions, end exclusive, of ``PASSAGE_WORDS``
    words or more.  A seed that many documents hold is matched with the first and
    the last of them, and with those of all its holders that agree with the document
    on the most words before it and after it.  So no other holder shares a longer
    stretch of equal words around the seed, and the work grows with the text and
    not with the pairs of documents.  Documents with null or short texts share nothing; rows that share
    an id are taken for copies of one document.
    """
    seed = T.StructType([T.StructField("seed", T.LongType()), T.StructField("at", T.IntegerType())])
    fields = [T.StructField("words", T.BinaryType()), T.StructField("seeds", T.ArrayType(seed))]

    def start():
        def work(texts):
            found = [seeds(t) for t in texts]
            return [[w for w, _, _ in found], [[{"seed": s, "at": a} for s, a in zip(x, y)] for _, x, y in found]]

        return work

    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    every = with_text_columns(docs, "text", fields, start, keep_text=False).where(F.size("seeds") > 0)
    every = every.groupBy("doc_id").agg(F.max(F.struct("words", "seeds")).alias("its")).select("doc_id", "its.*")
    # Written once, since the seeds' ends, their holders and the words around them are read from it.
    every = written(every, "passage-seeds")
    texts, every = every.select("doc_id", "words"), every.select("doc_id", F.inline("seeds"))
    held = written(every.join(ends_of(every, "seed"), "seed"), "passage-holders")
    # Where more than two places hold a seed, those that agree on the most words around it meet as well.
    crowded = held.where("places > 2").select("doc_id", "at", "seed").join(texts, "doc_id")
    begin = F.greatest(F.col("at") - AROUND, F.lit(0))
    before = F.reverse(F.decode(F.substr("words", begin + 1, F.col("at") - begin), "ISO-8859-1"))
    after = F.substr("words", F.col("at") + SEED_WORDS + 1, F.lit(AROUND))
    crowded = written(crowded.select("doc_id", "at", "seed", before.alias("before"), after.alias("after")), "passage-crowds")
    both = [h.select("doc_id", "at", F.inline(F.array("low", "high"))) for h in (held, closest(crowded))]
    matches = written(both[0].union(both[1]).where("doc_id != other").distinct(), "passage-matches")
    begin = F.greatest(F.col("other_at") - AROUND, F.lit(0))
    around = F.substr("words", begin + 1, F.col("other_at") - begin + SEED_WORDS + AROUND).alias("around")
    matches = matches.join(texts.withColumnRenamed("doc_id", "other"), "other").select("doc_id", F.struct("at", "other", "other_at", around).alias("match"))
    matches = matches.groupBy("doc_id").agg(F.collect_list("match").alias("matches")).join(texts, "doc_id")
    lists = [F.col(f"matches.{n}").alias(n) for n in ("at", "other", "other_at", "around")]
    schema = "doc_id long, n_repeated long, passages array<struct<first: long, end: long>>"
    return matches.select("doc_id", "words", *lists).mapInArrow(all_passages, schema)


def ends_of(held: DataFrame, by: str) -> DataFrame:
    """The first and the last document that hold the same, where they do, and the number of places in all."""
    place = F.struct(F.col("doc_id").alias("other"), F.col("at").alias("other_at"))
    ends = held.groupBy(by).agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("places"))
    return ends.where("low.other != high.other")


def closest(crowded: DataFrame) -> DataFrame:
    """The places ``low`` and ``high`` of other documents that agree on the most words before, and after, each place.

    ``crowded`` has places that share a ``seed`` and the words ``before`` (last
    one first) and ``after`` it.  Places with all of these in common meet the
    first and the last of their kind.  The others are sorted by the words on one
    side, so that the nearest ones of other documents agree the longest there.
    """
    kind = F.xxhash64("seed", "before", "after").alias("kind")
    place = F.struct(F.col("doc_id").alias("other"), F.col("at").alias("other_at"))
    kinds = crowded.groupBy("seed", "before", "after").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    kinds = written(kinds.select("*", kind, (F.col("low.other") != F.col("high.other")).alias("shared")), "passage-kinds")
    found = kinds.where("shared").select("kind", "low", "high")
    for side in ("before", "after"):
        ends = F.when(F.col("shared"), F.array("low", "high")).otherwise(F.array("low"))
        rows = kinds.select("seed", side, "kind", "shared", F.explode(ends).alias("place"))
        for name, order in (("low", [F.asc(side), F.asc("place")]), ("high", [F.desc(side), F.desc("place")])):
            sort = Window.partitionBy("seed").orderBy(*order)
            rows = rows.withColumn("last", F.lag("place").over(sort))
            other = F.when(F.col("last.other") != F.col("place.other"), F.col("last"))
            rows = rows.withColumn(name, F.last(other, ignorenulls=True).over(sort.rowsBetween(Window.unboundedPreceding, 0)))
        found = found.union(rows.where("NOT shared").select("kind", "low", "high"))
    return crowded.select("doc_id", "at", kind).join(found, "kind")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share long passages with others, and where, to cut or weigh them."""
    return repeated_passages(read_table(spark, root, "documents"))
