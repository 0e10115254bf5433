"""Personal data in documents: fixed patterns, and a conditional random field that finds more.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and phone
numbers.  A linear-chain conditional random field over word shapes then labels
the tokens around digits and at-signs, and adds what the patterns miss, such as
phone numbers without a country code.  It is trained from a small labelled table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.corpus import read_table, with_text_columns

KINDS = ("email", "ip", "card", "phone")
# Label 0 is "no personal data"; kind k begins with label 2k + 1 and goes on with 2k + 2.
LABELS = 2 * len(KINDS) + 1
FEATURES = 1 << 13
# Documents whose pattern matches serve as further labelled rows, at most about this many.
FITTED_DOCUMENTS = 2_000

# Made-up examples of personal data in forms that the patterns do not cover, and of
# other numbers.  Personal data stands in brackets after the first letter of its kind.
EXAMPLES = (
    "call me at p[(555) 010-4477] after five",
    "phone p[555-010-2231] or leave a note",
    "tel p[(212) 555-0142] ext",
    "fax p[212-555-0167] office",
    "ring p[555.010.9982] today",
    "her number is p[(646) 555-0110] she said",
    "mobile p[646.555.0199] only",
    "write to e[jo.doe@localhost] for help",
    "mail e[kim@intranet] about it",
    "server i[10.0.0.12:8080] is down",
    "host i[192.168.1.20:443] answers",
    "in 1987 there were 12 of them",
    "pages 112-118 and 230-236 of volume 4",
    "it cost 1,299.00 in 2021 and 999.50 later",
    "order 4471-22 shipped on 2021-03-04 at 12:30",
    "version 2.10.3 fixes 17 bugs",
    'id = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" was set',
    "see section 3.2.1 and table 14",
    "a ratio of 16:9 or 4:3 with 1080 lines",
    "item 00012345678 has 250 parts",
    "follow @handle and @other on it",
    "between 10-20 and 30-40 percent",
)

_DIGIT_OR_AT = re.compile("[0-9@]").search
_TOKENS = re.compile(r"\S+").finditer
# The classes of the patterns below cannot match in two ways, so every scan is linear.
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+").finditer
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_DOTTED = re.compile(r"[0-9]++((?:\.[0-9]++){3})?").finditer
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer

Span = tuple[int, int, int]  # kind, start and end


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then start; spans of one kind do not overlap."""
    spans: list[Span] = []
    if "@" in text:
        end = 0
        for local in _LOCAL_PART(text):
            # Part of this run may belong to the domain of the address before it.
            if local.end() > max(end, local.start()) and (domain := _DOMAIN(text, local.end())):
                spans.append((0, max(end, local.start()), domain.end()))
                end = domain.end()
    if not re.search("[0-9]", text):
        return spans
    for m in _DOTTED(text):
        if m[1] and all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in _DIGITS(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    for m in _PHONE(text):
        if 9 <= len(re.findall("[0-9]", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


_SHAPE = {c: "A" if 65 <= c <= 90 else "a" if 97 <= c <= 122 else "0" for c in [*range(48, 58), *range(65, 91), *range(97, 123)]}
_repeated = re.compile(r"(.)\1+").sub


def token_features(tokens: list[str]) -> list[list[int]]:
    """Hashed shape features of each token: its own exact and shortened shape, and its neighbours'."""
    exact = [t[:32].translate(_SHAPE) for t in tokens]
    short = ["^", *(_repeated(r"\1", s) for s in exact), "$"]
    rows = []
    for i, shape in enumerate(exact, 1):
        digits = min(20, shape.count("0"))
        names = (
            "e" + shape,
            "s" + short[i],
            "p" + short[i - 1],
            "n" + short[i + 1],
            f"b{short[i - 1]} {short[i]}",
            f"d{digits}{'@' in shape}",
        )
        rows.append([crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names])
    return rows


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Token positions in runs: every token with a digit or at-sign and two tokens on either side.

    All other tokens are taken to be no personal data.
    """
    if not _DIGIT_OR_AT(text):
        return []
    tokens = [m.span() for m in _TOKENS(text)]
    runs: list[list[tuple[int, int]]] = []
    done = 0
    for i, (start, end) in enumerate(tokens):
        if _DIGIT_OR_AT(text, start, end):
            if not runs or i - 2 > done:
                runs.append([])
                done = max(0, i - 2)
            runs[-1] += tokens[done : i + 3]
            done = min(len(tokens), i + 3)
    return runs


@dataclass(frozen=True)
class FieldModel:
    """Weights of features for each label, and of each label after another."""

    emit: np.ndarray
    follow: np.ndarray


def padded(rows: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """The features of several runs as one array, and which of its places hold a token."""
    longest = max(map(len, rows))
    features = np.zeros((len(rows), longest, 6), "i4")
    there = np.zeros((len(rows), longest), bool)
    for i, row in enumerate(rows):
        features[i, : len(row)] = row
        there[i, : len(row)] = True
    return features, there


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(runs: list[list[list[int]]], labels: list[list[int]], rounds: int = 120) -> FieldModel:
    """Maximise the runs' conditional likelihood by gradient steps over all of them."""
    features, there = padded(runs)
    gold = np.zeros(there.shape, "i8")
    for i, row in enumerate(labels):
        gold[i, : len(row)] = row
    one = np.eye(LABELS)[gold] * there[..., None]
    pairs = np.einsum("ntj,ntk->jk", one[:, :-1], one[:, 1:])
    size = FEATURES * LABELS
    weights, mean, square = (np.zeros(size + LABELS**2) for _ in range(3))
    index = features[there].ravel()
    for step in range(1, rounds + 1):
        emit, follow = weights[:size].reshape(FEATURES, LABELS), weights[size:].reshape(LABELS, LABELS)
        scores = emit[features].sum(axis=2)
        steps = there.shape[1]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            new = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + follow, 1)
            ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            new = _log_sum(follow + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], new, 0)
        total = _log_sum(ahead[:, -1], 1)
        share = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        both = ahead[:, :-1, :, None] + follow + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        both = np.exp(both - total[:, None, None, None]) * there[:, 1:, None, None]
        wrong = np.repeat((one - share)[there], 6, axis=0)
        up = np.stack([np.bincount(index, wrong[:, k], FEATURES) for k in range(LABELS)], axis=1)
        slope = np.concatenate([up.ravel(), (pairs - both.sum(axis=(0, 1))).ravel()]) - 0.1 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return FieldModel(weights[:size].reshape(FEATURES, LABELS).astype("f4"), weights[size:].reshape(LABELS, LABELS).astype("f4"))


def viterbi(model: FieldModel, runs: list[list[list[int]]]) -> list[list[int]]:
    """The likeliest labels of each run; runs of like length are decoded together."""
    found: list[list[int]] = [[] for _ in runs]
    by_length = sorted(range(len(runs)), key=lambda i: len(runs[i]))
    for at in range(0, len(runs), 512):
        some = by_length[at : at + 512]
        features, there = padded([runs[i] for i in some])
        scores = model.emit[features].sum(axis=2)
        best, back = scores[:, 0], np.zeros(scores.shape, "i1")
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + model.follow
            back[:, t] = np.where(there[:, t, None], ways.argmax(axis=1), np.arange(LABELS))
            best = np.where(there[:, t, None], ways.max(axis=1) + scores[:, t], best)
        label = best.argmax(axis=1)
        path = np.zeros(there.shape, "i1")
        for t in range(scores.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = back[np.arange(len(some)), t, label]
        for i, row in zip(some, path):
            found[i] = row[: len(runs[i])].tolist()
    return found


def labels_of(run: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """The label of each token of a run, given the spans of personal data."""
    labels, last = [], None
    for start, end in run:
        span = next((s for s in spans if s[1] < end and start < s[2]), None)
        labels.append(0 if span is None else 2 * span[0] + (2 if span == last else 1))
        last = span
    return labels


def example_rows(examples: Iterable[str] = EXAMPLES) -> list[tuple[str, list[Span]]]:
    """Texts and spans of examples written with brackets."""
    rows = []
    for example in examples:
        text, spans = "", []
        for plain, kind, data in re.findall(r"(.*?)(?:([eicp])\[(.*?)\]|$)", example):
            text += plain
            if kind:
                spans.append(("eicp".index(kind), len(text), len(text) + len(data)))
                text += data
        rows.append((text, spans))
    return rows


def fit(rows: Iterable[tuple[str, list[Span]]]) -> FieldModel:
    """Train on labelled texts; runs of over 40 tokens are left out, as they are lists of numbers."""
    runs, labels = [], []
    for text, spans in rows:
        for run in stretches(text):
            if len(run) <= 40:
                runs.append(token_features([text[a:b] for a, b in run]))
                labels.append(labels_of(run, spans))
    return train(runs, labels)


def added_spans(text: str, run: list[tuple[int, int]], labels: list[int], known: list[Span]) -> list[Span]:
    """Spans of labelled tokens without the signs around them, where no pattern has found anything."""
    spans: list[list[int]] = []
    for (start, end), label in zip(run, labels):
        if label:
            kind = (label - 1) // 2
            if label % 2 == 0 and spans and spans[-1][0] == kind and spans[-1][3] == start:
                spans[-1][2] = end
            else:
                spans.append([kind, start, end, 0])
        if spans:
            spans[-1][3] = next((a for a, _ in run if a > start), -1) if label else -1
    found = []
    for kind, start, end, _ in spans:
        body = text[start:end]
        start += len(body) - len(body.lstrip("\"'.,;:!?*#$%&<>[]{}|"))
        end = start + len(text[start:end].rstrip("\"'.,;:!?*#$%&<>[]{}|("))
        if start >= end or not _DIGIT_OR_AT(text, start, end) or any(a < end and start < b for _, a, b in known):
            continue
        # A number that fails the check sum is no card number, whatever it looks like.
        digits = "".join(c for c in text[start:end] if "0" <= c <= "9")
        if KINDS[kind] != "card" or (13 <= len(digits) <= 19 and passes_luhn(digits)):
            found.append((kind, start, end))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_private_data(docs: DataFrame, model: FieldModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` plus counts per kind, ``base_sha256`` (of the pattern spans) and ``spans``.

    Spans are ``kind:start:end`` in characters, end exclusive, by kind and then
    start.  Counts cover all spans of the patterns.  Whole texts are searched; a
    null text counts as empty and holds nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS]
    fields += [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]

    def start():
        model = shared.value

        def work(texts):
            base = [pattern_spans(t) for t in texts]
            runs = [(i, run) for i, t in enumerate(texts) for run in stretches(t)]
            labels = viterbi(model, [token_features([texts[i][a:b] for a, b in run]) for i, run in runs])
            spans = [list(b) for b in base]
            for (i, run), row in zip(runs, labels):
                if any(row):
                    spans[i] += added_spans(texts[i], run, row, base[i])
            counts = [[sum(s[0] == k for s in b) for b in base] for k in range(len(KINDS))]
            digests = [hashlib.sha256(joined(b).encode()).hexdigest() for b in base]
            return [*counts, digests, [joined(s) for s in spans]]

        return work

    return with_text_columns(docs, text, fields, start, keep_text)


def labelled_texts(docs: DataFrame, most: int = FITTED_DOCUMENTS) -> list[tuple[str, list[Span]]]:
    """Parts of about ``most`` documents at most, labelled by the patterns, as further training rows."""
    share = min(1.0, most / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = chosen.select(line).where(F.col("line").rlike("[0-9@]") & (F.length("line") <= 2_000)).limit(2 * most)
    return [(r["line"], pattern_spans(r["line"])) for r in lines.collect()]


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, to mask it or to leave the document out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    # The few examples weigh as much as the many lines of the corpus.
    model = fit(example_rows() * 10 + labelled_texts(docs))
    return find_private_data(docs, model, keep_text=False)
