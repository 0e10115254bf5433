"""Benchmark decontamination: find benchmark passages in training documents with suffix arrays.

Each task indexes its shards of the training text with a suffix array over
words.  Every suffix of the benchmark is looked up there by binary search, which
gives all places that share a window of words with it, and how far the longest
verbatim match there goes.  Documents do not move between executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.corpus import keeping_columns, read_table, with_text_columns

# Consecutive words that make a match; a shorter benchmark item must occur whole.
WINDOW = 10
# The benchmark goes to the executors in blocks of this many characters at most.
BLOCK_CHARS = 16 << 20

# ASCII letters fold to lower case; other ASCII characters but digits end a word.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case: runs of ASCII letters, digits and all other non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


def remaining(tokens: np.ndarray) -> np.ndarray:
    """For each position, how many tokens follow before the next 0, itself included."""
    ends = np.flatnonzero(tokens == 0)
    return np.diff(ends, prepend=-1).cumsum().repeat(np.diff(ends, prepend=-1)) - np.arange(len(tokens))


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order.  A 0 ends every suffix before it; the last token is 0.

    Sorted by one token first, then by twice as many in each round.
    """
    left, rank, length = remaining(tokens), tokens.astype("i8"), 1
    longest = int(left.max(initial=0))
    while length < longest:
        after = np.zeros(len(tokens), "i8")
        goes_on = np.flatnonzero(left > length)
        after[goes_on] = rank[goes_on + length]
        rank = np.unique(rank * (after.max() + 1) + after, return_inverse=True)[1]
        length *= 2
    starts = np.flatnonzero(tokens)
    return starts[np.argsort(rank[starts], kind="stable")]


def compare(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare suffixes of ``a`` at ``at`` with those of ``b`` at ``bt`` over ``most`` tokens at most.

    Returns -1, 0 or 1 for each pair, and how many tokens are equal.
    """
    sign, equal = np.zeros(len(at), "i8"), np.zeros(len(at), "i8")
    open_ = np.flatnonzero(most > 0)
    step = 0
    while len(open_):
        x, y = a[at[open_] + step], b[bt[open_] + step]
        sign[open_] = np.sign(x.astype("i8") - y)
        same = (x == y) & (x > 0)
        equal[open_] += same
        step += 1
        open_ = open_[same]
        open_ = open_[most[open_] > step]
    return sign, equal


def search(a: np.ndarray, order: np.ndarray, b: np.ndarray, bt: np.ndarray, most: np.ndarray, after: bool) -> np.ndarray:
    """Where suffixes of ``b`` belong in the suffix array ``order`` of ``a``: before or after equal ones."""
    low, high = np.zeros(len(bt), "i8"), np.full(len(bt), len(order), "i8")
    while len(busy := np.flatnonzero(low < high)):
        middle = (low[busy] + high[busy]) // 2
        sign, _ = compare(a, order[middle], b, bt[busy], most[busy])
        below = sign <= 0 if after else sign < 0
        low[busy[below]] = middle[below] + 1
        high[busy[~below]] = middle[~below]
    return low


class Items:
    """A block of benchmark items as word numbers, with their windows and their own suffix array."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.names: list[str] = []
        tokens, starts, lengths, owners = [np.zeros(0, "i4")], [], [], []
        at = 0
        for name, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if not found:
                continue
            size = min(window, len(found))
            count = len(found) - size + 1
            starts += range(at, at + count)
            lengths += [size] * count
            owners += [len(self.names)] * count
            self.names.append(name)
            tokens.append(np.array([*found, 0], "i4"))
            at += len(found) + 1
        self.tokens = np.append(np.concatenate(tokens), np.int32(0))
        self.order = suffix_array(self.tokens)
        starts, lengths, owners = (np.array(x, "i8") for x in (starts, lengths, owners))
        # Equal windows are looked up once: those with the same place in the item's own order.
        place = search(self.tokens, self.order, self.tokens, starts, lengths, after=False)
        _, first, self.same = np.unique(place * (window + 1) + lengths, return_index=True, return_inverse=True)
        self.starts, self.lengths = starts[first], lengths[first]
        by_window = np.lexsort((owners, self.same))
        self.owners = owners[by_window]
        self.owned_from = np.searchsorted(self.same[by_window], np.arange(len(first) + 1))
        self.single = np.unique(self.tokens[self.starts[self.lengths == 1]])
        self.pairs = np.unique(self._pair(self.tokens))

    def _pair(self, tokens: np.ndarray) -> np.ndarray:
        """Each token joined with the next; -1 where either is 0."""
        pair = (tokens[:-1].astype("i8") << 32) | tokens[1:]
        return np.where((tokens[:-1] > 0) & (tokens[1:] > 0), pair, -1)

    def matchable(self, tokens: np.ndarray) -> np.ndarray:
        """``tokens`` with 0 for every word that stands in no pair of words of the benchmark.

        No match can contain such a word, unless an item is this one word.
        """
        known = np.flatnonzero(pairs := self._pair(tokens) + 1)
        pairs = pairs[known] - 1
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = known[self.pairs[place] == pairs]
        keep = np.zeros(len(tokens), bool)
        keep[known] = keep[known + 1] = True
        if len(self.single):
            keep |= np.isin(tokens, self.single)
        return np.where(keep, tokens, 0)

    def find(self, texts: list[str]) -> list[list]:
        """For each text: its number of words, hit spans of words, items found and longest match."""
        numbers = self.numbers.get
        parts, sizes = [], []
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            parts += [np.fromiter(map(numbers, words, repeat(0)), "i4", len(words)), np.zeros(1, "i4")]
        doc_starts = np.cumsum([0, *(n + 1 for n in sizes)])
        spans: list[list] = [[] for _ in texts]
        items: list[list[str]] = [[] for _ in texts]
        longest = [0] * len(texts)
        if self.names:
            tokens = self.matchable(np.concatenate(parts))
            # Between matchable stretches a single 0 is enough.
            kept = np.flatnonzero((tokens > 0) | np.append(True, tokens[:-1] > 0))
            tokens = np.append(tokens[kept], np.int32(0))
            order = suffix_array(tokens)
            low = search(tokens, order, self.tokens, self.starts, self.lengths, after=False)
            high = search(tokens, order, self.tokens, self.starts, self.lengths, after=True)
            window = np.repeat(np.arange(len(low)), high - low)
            places = order[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[window]]
            if len(places):
                at = kept[places]
                doc = np.searchsorted(doc_starts, at, side="right") - 1
                self._spans(at - doc_starts[doc], self.lengths[window], doc, spans)
                self._items(np.unique(doc * len(low) + window), len(low), items)
                self._longest(tokens, places, doc, longest)
        return [sizes, spans, items, longest]

    def _spans(self, start: np.ndarray, length: np.ndarray, doc: np.ndarray, spans: list[list]) -> None:
        by_place = np.lexsort((start, doc))
        for d, s, e in zip(doc[by_place].tolist(), start[by_place].tolist(), (start + length)[by_place].tolist()):
            if spans[d] and spans[d][-1]["first"] <= s <= spans[d][-1]["end"]:
                spans[d][-1]["end"] = max(e, spans[d][-1]["end"])
            else:
                spans[d].append({"first": s, "end": e})

    def _items(self, pairs: np.ndarray, windows: int, items: list[list[str]]) -> None:
        doc, window = np.divmod(pairs, windows)
        begin, count = self.owned_from[window], self.owned_from[window + 1] - self.owned_from[window]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = self.owners[np.repeat(begin, count) + step]
        for d, o in zip(*np.divmod(np.unique(np.repeat(doc, count) * len(self.names) + owner), len(self.names))):
            items[d].append(self.names[o])

    def _longest(self, tokens: np.ndarray, places: np.ndarray, doc: np.ndarray, longest: list[int]) -> None:
        """The longest match at a place is with one of the two benchmark suffixes next to it in order."""
        places, first = np.unique(places, return_index=True)
        most = np.full(len(places), len(self.tokens))
        next_ = search(self.tokens, self.order, tokens, places, most, after=False)
        for beside in (np.maximum(next_ - 1, 0), np.minimum(next_, len(self.order) - 1)):
            _, equal = compare(tokens, places, self.tokens, self.order[beside], most)
            for d, n in zip(doc[first].tolist(), equal.tolist()):
                longest[d] = max(longest[d], n)


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size; an item without an id has an empty one."""
    block, held = [], 0
    for name, body in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        body = body or ""
        if block and held + len(body) > BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append((name or "", body))
        held += len(body)
    yield block


def hit_words(spans: Column) -> Column:
    """How many words the spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(sum_, span):
        new = F.greatest(span["end"] - F.greatest(span["first"], sum_["end"]), F.lit(0))
        return F.struct(F.greatest(sum_["end"], span["end"]).alias("end"), (sum_["hit"] + new).alias("hit"))

    return F.aggregate(spans, start, add, lambda sum_: sum_["hit"])


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` plus what they share with the benchmark.

    New columns: ``n_words``, ``spans`` (word positions covered by matches of
    ``WINDOW`` words or of a whole shorter item), ``items`` (ids of the items
    matched), ``longest_match`` (words) and ``n_hit`` (words in spans).  Null or
    empty texts have no words, and an empty benchmark matches nothing.
    """
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    parts = []
    found = docs
    for k, block in enumerate(blocks(benchmark, item, text)):
        shared = docs.sparkSession.sparkContext.broadcast(Items(block))
        fields = [
            T.StructField("n_words", T.LongType()),
            T.StructField(f"_spans{k}", T.ArrayType(span)),
            T.StructField(f"_items{k}", T.ArrayType(T.StringType())),
            T.StructField(f"_longest{k}", T.LongType()),
        ]
        found = with_text_columns(found, text, fields, lambda shared=shared: shared.value.find)
        parts.append(k)
    found = found.withColumns(
        {
            "spans": F.array_sort(F.concat(*[F.col(f"_spans{k}") for k in parts])),
            "items": F.array_sort(F.array_distinct(F.concat(*[F.col(f"_items{k}") for k in parts]))),
            "longest_match": F.array_max(F.array(*[F.col(f"_longest{k}") for k in parts])),
        }
    ).withColumn("n_hit", hit_words(F.col("spans")))
    return found.drop(*[f"_{name}{k}" for k in parts for name in ("spans", "items", "longest")], *([] if keep_text else [text]))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns they came with."""
    return keeping_columns(docs, ["text"], lambda d: find_benchmark(d, benchmark).where("n_hit = 0"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it gives away."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, root, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "spans",
    )
