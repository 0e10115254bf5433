"""Best-fit packing: whole documents packed into training sequences with hardly any room left over.

How well documents fit together depends on their numbers of tokens alone.  There
are no more different lengths than tokens in a sequence, so a table of how many
documents have each length is all that the search for a packing needs, at any size
of corpus.  Its result says how many sequences are filled with which lengths; each
document then looks up its place by its number among those of the same length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from random import Random

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from aidledger.llm.byte_pairs import SPLIT_PATTERN
from aidledger.llm.corpus import read_table, with_text_columns, written

SEQUENCE_TOKENS = 1024
CLOSING_ID = 2
DEAD_ENDS = 50  # packings given up or completed before a search ends
ROUNDS = 60  # times that part of the sequences are filled anew
FILLINGS = 12  # fillings compared around one longest document
LONG_TEXT = 1 << 20  # characters encoded at once; longer texts are cut between words
BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")  # no token reaches over the start of such a space
LONG_SPACE = re.compile(r"\s{1000}")

Filling = tuple[tuple[int, int], ...]  # lengths and how often each occurs, longest first


Packing = list[tuple[Filling, int]]  # fillings and how many sequences get each


def sequences(packing: Packing) -> int:
    return sum(copies for _, copies in packing)


def lengths_in(packing: Packing) -> Counter:
    """How many documents of each length a packing holds."""
    held: Counter = Counter()
    for filling, copies in packing:
        for length, times in filling:
            held[length] += times * copies
    return held


def room_left(filling: Filling, room: int) -> int:
    return room - sum(length * times for length, times in filling)


def merit(packing: Packing, room: int) -> tuple[int, int]:
    """Less is better: few sequences, and free room that lies together, as more fits there."""
    return sequences(packing), -sum(copies * room_left(f, room) ** 2 for f, copies in packing)


def best_fit(counts: dict[int, int], room: int) -> Packing:
    """A packing by best fit, longest first: each document goes where it leaves the least room."""
    begun: dict[int, Packing] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            tightest = min((r for r, fillings in begun.items() if r >= length and fillings), default=None)
            filling, copies = begun[tightest].pop() if tightest else ((), left)
            free = tightest or room
            each = min(free // length, left)
            filled = min(copies, left // each)
            left -= filled * each
            if filling and filled < copies:
                begun[tightest].append((filling, copies - filled))
            begun[free - each * length].append(((*filling, (length, each)), filled))
    return [f for fillings in begun.values() for f in fillings]


def dominates(one: Filling, two: Filling) -> bool:
    """Whether the documents of ``two`` fit into the lengths of ``one``, so that ``one`` is never the worse choice."""
    rooms = [length for length, times in one for _ in range(times)]
    for length, times in two:
        for _ in range(times):
            fitting = [r for r in rooms if r >= length]
            if not fitting:
                return False
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
    return True


def completions(counts: dict[int, int], room: int, compared: int) -> Iterator[Filling]:
    """Ways to fill a sequence around the longest document left, least room left over first.

    Equally full ones come with the fewest documents first, as short documents
    fill gaps later.  Fillings that another one dominates are left out.
    """
    longest = max(counts)
    room -= longest
    lengths = sorted(n for n in counts if n <= room and counts[n] > (n == longest))
    held = [counts[n] - (n == longest) for n in lengths]
    # Bit t of sums[i] tells whether some of the i shortest lengths add up to t.
    sums = [1]
    for length, times in zip(lengths, held):
        bits, times, some = sums[-1], min(times, room // length), 1
        while times:
            some = min(some, times)
            bits |= bits << length * some
            times, some = times - some, some * 2
        sums.append(bits & (2 << room) - 1)

    def parts(wanted: int, among: int) -> Iterator[Filling]:
        if not wanted:
            yield ()
        for i in reversed(range(among)):
            for times in range(min(held[i], wanted // lengths[i]), 0, -1):
                rest = wanted - times * lengths[i]
                if sums[i] >> rest & 1:
                    for more in parts(rest, i):
                        yield ((lengths[i], times), *more)

    fillings = (f for total in range(room, -1, -1) if sums[-1] >> total & 1 for f in parts(total, len(lengths)))
    some = sorted(islice(fillings, compared), key=lambda f: (room_left(f, room), sum(times for _, times in f)))
    seen: list[Filling] = []
    for filling in some:
        if not any(dominates(other, filling) for other in seen):
            seen.append(filling)
            whole = Counter(dict(filling)) + Counter([longest])
            yield tuple(sorted(whole.items(), reverse=True))


def least_sequences(counts: dict[int, int], room: int) -> int:
    """A number of sequences that no packing can do with less than.

    For each ``small``, documents longer than half a sequence need one each, and
    those from ``small`` to half a sequence can only use the room beside them.
    """
    best = -(-sum(n * c for n, c in counts.items()) // room)
    for small in [n for n in counts if 2 * n <= room]:
        alone = sum(c for n, c in counts.items() if n > room - small)
        halves = {n: c for n, c in counts.items() if room < 2 * n <= 2 * (room - small)}
        rest = sum(n * c for n, c in counts.items() if small <= n and 2 * n <= room)
        beside = sum((room - n) * c for n, c in halves.items())
        best = max(best, alone + sum(halves.values()) + max(0, -(-(rest - beside) // room)))
    return max(best, sum(c for n, c in counts.items() if 2 * n > room))


def search(counts: dict[int, int], room: int, best: Packing, compared: int = FILLINGS) -> Packing:
    """Branch and bound by bin completion: a packing of more merit than ``best``, or ``best`` itself.

    Sequences are filled around the longest document left, each filling as often
    as the documents allow.  The search turns back where the room left over shows
    that ``best`` cannot be beaten any more.
    """
    left = dict(counts)
    total = sum(n * c for n, c in left.items())
    least = least_sequences(left, room)
    taken: Packing = []
    choices = [completions(left, room, compared)]
    wasted = ends = 0
    while choices and ends < DEAD_ENDS and sequences(best) > least:
        filling = next(choices[-1], None)
        if filling:
            copies = min(left[n] // times for n, times in filling)
            taken.append((filling, copies))
            wasted += copies * room_left(filling, room)
            left = {n: c for n, c in (Counter(left) - lengths_in([(filling, copies)])).items()}
            hopeful = wasted <= sequences(best) * room - total
            if hopeful and left:
                choices.append(completions(left, room, compared))
                continue
            if hopeful:
                best = min(best, list(taken), key=lambda packing: merit(packing, room))
            ends += 1
        else:
            choices.pop()
        if taken:
            filling, copies = taken.pop()
            wasted -= copies * room_left(filling, room)
            left = dict(Counter(left) + lengths_in([(filling, copies)]))
    return best


def fill_sequences(counts: dict[int, int], room: int) -> Packing:
    """Fillings and how many sequences get each, so that all documents are packed into as few as found.

    ``counts`` says how many documents have each length, none longer than
    ``room``.  The best packing so far, at first one by best fit, is the bound of
    the search.  Then the emptiest sequences are opened together with some others
    and filled anew, until no better packing can exist or ``ROUNDS`` are over.
    """
    full: Packing = [(((room, 1),), counts[room])] if counts.get(room) else []
    counts = {n: c for n, c in counts.items() if c and n < room}
    if not counts:
        return full
    least = least_sequences(counts, room)
    best = search(counts, room, best_fit(counts, room))
    random = Random(1)

    for _ in range(ROUNDS):
        if sequences(best) == least:
            break
        share = random.choice((0.03, 0.1, 0.3))
        opened, kept, wanted = [], [], share * sequences(best) / 3 + 7
        for filling, copies in sorted(best, key=lambda f: room_left(f[0], room), reverse=True):
            if (room_left(filling, room) and wanted > 0) or random.random() < share:
                opened.append((filling, copies))
                wanted -= copies
            else:
                kept.append((filling, copies))
        lengths = lengths_in(opened)
        anew = search(lengths, room, best_fit(lengths, room), random.choice((1, FILLINGS)))
        if merit(anew, room) <= merit(opened, room):
            best = kept + anew
    return full + best


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes as: printable ones stand for themselves, others follow from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function that gives a text's token ids, without special tokens; built once per Python process.

    ``definition`` describes a byte-level vocabulary for the package tokenizers.
    The package tiktoken gives the same ids in a fifth of the time, but fails on
    very long runs of white space.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    thorough = Tokenizer.from_str(definition)
    thorough.encode_special_tokens = True
    letters = byte_letters()
    special = thorough.get_added_tokens_decoder()
    ranks = {bytes(letters[c] for c in token): i for token, i in thorough.get_vocab().items() if i not in special}
    fast = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        ids, start = [], 0
        while True:
            cut = BETWEEN_WORDS.search(text, start + LONG_TEXT)
            some = text[start : cut.start() if cut else None]
            if LONG_SPACE.search(some):
                ids += thorough.encode_batch_fast([some], add_special_tokens=False)[0].ids
            else:
                ids += fast.encode_ordinary(some)
            if not cut:
                return np.array(ids, "<u4")
            start = cut.start()

    return encode


def document_pieces(docs: DataFrame, definition: str, room: int, with_tokens: bool) -> DataFrame:
    """``doc_id`` and the pieces of each document; ``rank`` numbers those of one length in one ``task`` from 0."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = [T.StructField(n, T.LongType()) for n in ("piece", "start", "length", "ids_crc32", "rank")]
    if with_tokens:
        fields.append(T.StructField("tokens", T.ArrayType(T.IntegerType())))

    def start():
        encode = encoder(shared.value)
        seen: Counter = Counter()

        def pieces(text: str) -> list[dict]:
            ids = np.append(encode(text), np.array([CLOSING_ID], "<u4"))
            found = []
            first = len(ids) % room or room
            for begin, end in zip([0, *range(first, len(ids), room)], range(first, len(ids) + 1, room)):
                some = ids[begin:end]
                piece = {"piece": len(found), "start": begin, "length": len(some), "ids_crc32": zlib.crc32(some.tobytes())}
                piece["rank"] = seen[len(some)]
                if with_tokens:
                    piece["tokens"] = some.astype("i4")
                seen[len(some)] += 1
                found.append(piece)
            return found

        return lambda texts: [[pieces(t) for t in texts]]

    cut = [T.StructField("pieces", T.ArrayType(T.StructType(fields)))]
    rows = with_text_columns(docs.select("doc_id", "text"), "text", cut, start, keep_text=False)
    return rows.select("doc_id", F.spark_partition_id().alias("task"), F.inline("pieces"))


def places(packing: Packing) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go: ``length, first, last, times, sequence, offset``.

    Those numbered from ``first`` to ``last`` fill the sequences from
    ``sequence`` on, ``times`` in each, from ``offset`` on.
    """
    found, used, sequence = [], Counter(), 0
    for filling, copies in packing:
        offset = 0
        for length, times in filling:
            first = used[length]
            used[length] += times * copies
            found.append((length, first, used[length] - 1, times, sequence, offset))
            offset += times * length
        sequence += copies
    return found


def packed_sequences(docs: DataFrame, definition: str, room: int = SEQUENCE_TOKENS, with_tokens: bool = True) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most ``room`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.
    ``definition`` is the JSON text of a tokenizer.  Each document ends with a
    closing token.  Only documents longer than a sequence are cut: the first
    piece takes what is left over, the others fill a sequence each.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (a checksum of its tokens),
    ``sequence_id``, ``offset`` (its place there) and, if asked for, ``tokens``.
    A null or empty text is one closing token; repeated rows are packed each on
    their own, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = written(document_pieces(docs, definition, room, with_tokens), "pieces")
    by_task = written(pieces.groupBy("length", "task").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    # At most some thousand rows: how many there are depends on the number of different lengths, not of documents.
    table = spark.createDataFrame(
        places(fill_sequences(counts, room)), "length long, first long, last long, times long, sequence long, at long"
    )
    pieces = pieces.join(numbered, ["length", "task"]).withColumn("number", F.col("earlier") + F.col("rank"))
    found = pieces.join(F.broadcast(table), "length").where("number between first and last")
    return found.select(
        "doc_id",
        F.col("piece").cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        F.expr("sequence + (number - first) div times").alias("sequence_id"),
        F.expr("at + (number - first) % times * length").alias("offset"),
        *(["tokens"] if with_tokens else []),
    )


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes when all are packed into training sequences."""
    return packed_sequences(read_table(spark, root, "documents"), tokenizer_definition(), with_tokens=False)
