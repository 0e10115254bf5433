"""Byte-level byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one encoding, and so exactly one
last token.  A token that ends at byte ``i`` is that last token when it may
follow the last token of the prefix before it, that is, when the two bytes
strings joined encode to just these two tokens.  Storing the last token of each
prefix gives the encoding by walking back, lets text be appended without
starting over, and keeps the work linear in the length of the piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aidledger.llm.corpus import read_table, with_text_columns

# How text is split into pieces before encoding; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose encodings a Python worker remembers; when full, it starts afresh.
REMEMBERED_PIECES = 600_000
# Longer ones hardly come again; a text without spaces is a single part.
REMEMBERED_LENGTH = 64

# Cuts a text at each space that a word or sign follows.
before_word = re.compile(r" (?=\S)").split

# Above every rank: two tokens that no merge joins.
NEVER = 1 << 60


class BytePairs:
    """A byte-pair vocabulary: encodes pieces and whole texts, and decodes ids."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        """``ranks``: lines of a base64 token and its rank, as in ``.tiktoken`` files."""
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        # Every ending of a token, so that a search for tokens ending at a byte stops early.
        self.endings = {t[i:] for t in self.rank for i in range(len(t))}
        self.split = regex.compile(pattern).findall
        self._follows: dict[tuple[int, int], bool] = {}
        self._halves: dict[int, list[int]] = {}
        self._pieces: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def merged(self, text: bytes, below: int = NEVER) -> list[int]:
        """The encoding of a short byte string by its definition: merge the lowest-ranked pair first.

        Only merges ranked under ``below`` are made.
        """
        rank, parts = self.rank, [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best, at = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [rank[p] for p in parts]

    def halves(self, token: int) -> list[int]:
        """The two tokens that merge into ``token``, or fewer or more if no merge gives it."""
        known = self._halves.get(token)
        if known is None:
            known = self._halves[token] = self.merged(self.token[token], below=token)
        return known

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together.

        Looking back in time, the token merged last is undone first.  The two
        tokens beside the boundary may not merge with each other before one of
        them merges away from the boundary; of equal ranks, the left one merges first.
        """
        key = (first, second)
        known = self._follows.get(key)
        if known is None:
            if len(self._follows) > REMEMBERED_PIECES:
                self._follows.clear()
            known = self._follows[key] = self._stay_apart(first, second)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        rank, token = self.rank, self.token
        if not (self.may_begin(left) and self.may_begin(right)):
            return False
        left_until = right_until = NEVER
        while True:
            joined = rank.get(token[left] + token[right], NEVER)
            if joined < left_until and joined <= right_until and joined != NEVER:
                return False
            if len(token[left]) == len(token[right]) == 1:
                return True
            if len(token[right]) == 1 or (left > right and len(token[left]) > 1):
                left_until, left = left, self.halves(left)[1]
            else:
                right_until, right = right, self.halves(right)[0]

    def may_begin(self, token: int) -> bool:
        """Whether the token's own bytes encode to it."""
        return len(self.token[token]) == 1 or len(self.halves(token)) == 2

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece, packed like those of a text."""
        raw = piece.encode("utf-8", "surrogatepass")
        whole = self.rank.get(raw)
        return array("I", Prefixes(self).append(raw).ids() if whole is None else [whole]).tobytes()

    def remembered_piece(self, piece: str) -> bytes:
        """As ``encode_piece``, but a piece that is also a part of texts, or was seen before, is not encoded again."""
        known = self._parts.get(piece[1:]) if piece[0] == " " else None
        known = known or self._pieces.get(piece)
        if known is None:
            known = self.encode_piece(piece)
            if len(self._pieces) > REMEMBERED_PIECES:
                self._pieces.clear()
            if len(piece) <= REMEMBERED_LENGTH:
                self._pieces[piece] = known
        return known

    def encode_packed(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        A space before a character that is no white space always starts a new
        piece, so texts are cut there first and the encodings of the parts are
        remembered together.
        """
        first, *rest = before_word(text)
        known = self._parts
        parts = [self._pack(first)]
        try:
            parts += [known[p] for p in rest]
        except KeyError:
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            del parts[1:]
            for part in rest:
                packed = known.get(part)
                if packed is None:
                    packed = self._pack(" " + part)
                    if len(part) <= REMEMBERED_LENGTH:
                        known[part] = packed
                parts.append(packed)
        return b"".join(parts)

    def _pack(self, text: str) -> bytes:
        pieces = self.split(text)
        # A part of one piece is remembered as a part; kept as a piece too, it would take its memory twice.
        if len(pieces) == 1:
            return self._pieces.get(text) or self.encode_piece(text)
        return b"".join(map(self.remembered_piece, pieces))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


class Prefixes:
    """The last token of every prefix of one piece; text is appended or cut off at its end."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.text = bytearray()
        self.last: list[int] = []

    def append(self, more: bytes) -> Prefixes:
        """Extend the piece; the prefixes that are there already keep their tokens."""
        pairs, last = self.pairs, self.last
        rank, endings, follows = pairs.rank.get, pairs.endings, pairs._follows.get
        start = len(self.text)
        self.text += more
        text = bytes(self.text)
        for end in range(start + 1, len(text) + 1):
            for begin in range(end - 1, -1, -1):
                part = text[begin:end]
                token = rank(part)
                if token is None:
                    if part in endings:
                        continue
                    raise ValueError("the vocabulary lacks a single byte")
                if begin:
                    before = last[begin - 1]
                    fits = follows((before, token))
                    if fits is None:
                        fits = pairs.may_follow(before, token)
                else:
                    fits = pairs.may_begin(token)
                if fits:
                    last.append(token)
                    break
        return self

    def cut(self, length: int) -> Prefixes:
        """Keep the first ``length`` bytes, whose encoding is stored already."""
        del self.text[length:], self.last[length:]
        return self

    def replace(self, start: int, end: int, new: bytes) -> Prefixes:
        """Put ``new`` in place of bytes ``start`` to ``end``; only what follows ``start`` is worked out again."""
        rest = bytes(self.text[end:])
        return self.cut(start).append(new + rest)

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        found, end = [], len(self.text)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.pairs.token[found[-1]])
        return found[::-1]


@lru_cache(maxsize=2)
def pairs_of(ranks: bytes, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The vocabulary, built once per Python process."""
    return BytePairs(ranks, pattern)


def vocabulary_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """The rank file ``name`` in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` plus the array column ``tokens`` with the ids of every whole text.

    A null text has no tokens, like an empty one.  Rows are encoded on their
    own, so repeated rows give repeated results and an empty table an empty one.
    The rank file is a few megabytes at most and goes to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        # What the encoder remembers goes when the task ends, as the worker may do other work next.
        pairs = BytePairs(shared.value)
        return lambda texts: [[np.frombuffer(pairs.encode_packed(t), "<u4").astype("i4") for t in texts]]

    return with_text_columns(docs, text, [T.StructField(tokens, T.ArrayType(T.IntegerType()))], start)


def encoding_digests(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` without its texts, plus the number of tokens and SHA-256 digests of ids and decoded bytes.

    The ids are decoded again, so equal digests of text and ``decoded_sha256``
    prove an exact round trip.  Null counts as an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]

    def start():
        pairs = pairs_of(shared.value)

        def work(texts):
            counts, ids, decoded = [], [], []
            for text in texts:
                packed = pairs.encode_packed(text)
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                back = pairs.decode(np.frombuffer(packed, "<u4").tolist())
                decoded.append(hashlib.sha256(back).hexdigest())
            return [counts, ids, decoded]

        return work

    return with_text_columns(docs, text, fields, start, keep_text=False)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and digests of every document, to check a tokenized corpus against its source."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encoding_digests(docs, vocabulary_file())
