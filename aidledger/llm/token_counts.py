"""Token counts that follow edits: a segment tree of counts over the parts of each document.

A document is cut into short parts at places where a new piece of the tokenizer
always begins, so its token count is the sum over its parts.  An edit encodes
only the parts it touches again, with the part before them if the cut between
them is gone, and updates the sums above them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aidledger.llm.byte_pairs import BytePairs, pairs_of, vocabulary_file
from aidledger.llm.corpus import read_table, with_text_columns
from aidledger.llm.private_data import KINDS, pattern_spans

# Characters after which a part ends at the next possible cut.
PART_CHARS = 400

_cut = re.compile(r" (?=\S)")


def parts_of(text: str) -> list[str]:
    """``text`` in parts of ``PART_CHARS`` characters or a little more.

    Cuts are before a space that is followed by something else than white
    space: there a piece begins, whatever stands before it.
    """
    parts, start = [], 0
    while (cut := _cut.search(text, start + PART_CHARS)) is not None:
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class CountedText:
    """A text with its token count, kept up to date as parts of the text are replaced."""

    def __init__(self, text: str, pairs: BytePairs):
        self.pairs = pairs
        self.encoded_chars = 0
        self._build(parts_of(text))

    def _build(self, parts: list[str], counts: list[int] | None = None) -> None:
        size = 1 << max(0, len(parts) - 1).bit_length()
        self.size = size
        self.parts = parts + [""] * (size - len(parts))
        counts = counts or [self._count(p) for p in parts]
        # Node k has the children 2k and 2k + 1; the parts are the nodes from ``size`` on.
        self.chars = [0] * size + list(map(len, self.parts))
        self.tokens = [0] * size + counts + [0] * (size - len(parts))
        for node in range(size - 1, 0, -1):
            self._add_up(node)

    def _count(self, part: str) -> int:
        self.encoded_chars += len(part)
        return len(self.pairs.encode_packed(part)) // 4

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, part: int, text: str) -> None:
        self.parts[part] = text
        node = part + self.size
        self.chars[node], self.tokens[node] = len(text), self._count(text) if text else 0
        while node > 1:
            node //= 2
            self._add_up(node)

    def __len__(self) -> int:
        return self.chars[1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def locate(self, at: int) -> tuple[int, int]:
        """The part that holds character ``at`` (the last one with text for the end) and the place in it."""
        node, at = 1, min(at, max(0, len(self) - 1))
        while node < self.size:
            node *= 2
            if at >= self.chars[node]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters ``start`` to ``end``."""
        start, end = max(0, min(start, len(self))), max(0, min(end, len(self)))
        first, offset = self.locate(start)
        offset += start == len(self) > 0
        last, _ = self.locate(max(start, end - 1))
        # The character after the edit decides with the edit where its piece begins.
        following, _ = self.locate(end)
        last = max(last, following)
        touched = "".join(self.parts[first : last + 1])
        touched = touched[:offset] + new + touched[offset + end - start :]
        while first and not _cut.match(touched):
            first -= 1
            touched = self.parts[first] + touched
        # A cut also needs the character after its space, which may now be gone.
        while last + 1 < self.size and self.parts[last + 1] and not _cut.match(self.parts[last + 1]):
            last += 1
            touched += self.parts[last]
        for part in range(first + 1, last + 1):
            if self.parts[part]:
                self._set(part, "")
        if len(touched) > 8 * PART_CHARS:
            counts = self.tokens[self.size :]
            fresh = parts_of(touched)
            self._build(
                self.parts[:first] + fresh + self.parts[last + 1 :],
                counts[:first] + [self._count(p) for p in fresh] + counts[last + 1 :],
            )
        else:
            self._set(first, touched)


def count_masked(docs: DataFrame, ranks: bytes, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` plus token counts before and after personal data is masked.

    New columns: ``n_tokens``, ``n_edits`` (spans replaced by ``[email]`` and the
    like), ``n_tokens_masked`` and ``n_chars_recounted`` (what the edits made it
    encode again).  A null text counts as empty: no tokens and no edits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_edits", "n_tokens_masked", "n_chars_recounted")]

    def start():
        pairs = pairs_of(shared.value)

        def work(texts):
            rows = []
            for text in texts:
                counted = CountedText(text, pairs)
                before, encoded = counted.n_tokens, counted.encoded_chars
                edits, free = [], len(text) + 1
                # From the end, so that earlier positions stay; of overlapping spans the later one counts.
                for kind, a, b in sorted(pattern_spans(text), key=lambda s: s[1:], reverse=True):
                    if b <= free:
                        edits.append((a, b, f"[{KINDS[kind]}]"))
                        free = a
                for edit in edits:
                    counted.replace(*edit)
                rows.append((before, len(edits), counted.n_tokens, counted.encoded_chars - encoded))
            return [list(column) for column in zip(*rows)]

        return work

    return with_text_columns(docs, text, fields, start, keep_text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document as it is and with personal data masked, to plan a training budget."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_masked(docs, vocabulary_file(), keep_text=False)
