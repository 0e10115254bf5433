"""Language identification with error-correcting output codes.

Every language gets a codeword.  For each bit of the code, a binary classifier
over character n-grams tells the languages whose bit is set from the others.
A text takes the language whose codeword fits the classifiers' margins best,
where a confident wrong bit costs more than a doubtful one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.corpus import read_table, with_text_columns

# N-grams of three bytes are hashed into this many features.
FEATURES = 1 << 15
# The classifiers are fitted on about this many documents of each language at most.
FITTED_DOCUMENTS = 4_000
UNDETERMINED = "und"

# Letters become lower case and other ASCII characters become spaces.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords of -1 and 1, one row per language, and the features' weights, one column per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(count: int) -> np.ndarray:
    """``count`` codewords that differ from each other in half of their bits (rows of a Hadamard matrix)."""
    matrix = np.ones((1, 1), "f4")
    while len(matrix) < max(8, count):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:count, 1:]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts one after another, and where each text's begin.

    A text is set between two spaces, so even an empty one has an n-gram.
    """
    folded = [b" " + t.encode("utf-8", "surrogatepass").translate(_FOLD) + b"  " for t in texts]
    data = np.frombuffer(b"".join(folded), "u1").astype("u4")
    starts = np.cumsum([0] + [len(t) for t in folded[:-1]])
    codes = (data << 16) | (np.roll(data, -1) << 8) | np.roll(data, -2)
    return ((codes * np.uint32(2654435761)) >> np.uint32(17)).astype("i4"), starts


def fit(docs: DataFrame, text: str = "text", language: str = "lang", most: int = FITTED_DOCUMENTS) -> LanguageModel:
    """Fit the bit classifiers on the labelled documents, about ``most`` of each language at most.

    Documents are chosen by a hash of their text.  Rows without text or
    language are not used; without any other rows the model knows no language.
    """
    docs = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language")
    )
    rows = {r["language"]: r["count"] for r in docs.groupBy("language").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], np.zeros((0, 7), "f4"), np.zeros((FEATURES, 7), "f4"))
    share = F.coalesce(
        *[F.when(F.col("language") == k, F.lit(min(1.0, most / n))) for k, n in rows.items()]
    )
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            known = np.array(batch.column(1).to_pylist())
            for name in set(known):
                texts = [batch.column(0)[int(i)].as_py() for i in np.flatnonzero(known == name)]
                total = totals.setdefault(str(name), np.zeros(FEATURES, "i8"))
                for text in texts:
                    total += np.bincount(ngrams([text])[0], minlength=FEATURES)
        names = list(totals)
        counts = [totals[n].tobytes() for n in names]
        yield pa.RecordBatch.from_arrays([pa.array(names, "string"), pa.array(counts, "binary")], ["language", "counts"])

    # The sample is bounded, so eight tasks hold it and return eight rows a language.
    totals = np.zeros((len(languages), FEATURES))
    for row in chosen.repartition(8).mapInArrow(count, "language string, counts binary").collect():
        totals[languages.index(row["language"])] += np.frombuffer(row["counts"], "i8")
    rates = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((FEATURES, codes.shape[1]), "f4")
    for bit in range(codes.shape[1]):
        ones = codes[:, bit] > 0
        if ones.any() and not ones.all():
            weights[:, bit] = np.log(rates[ones].mean(axis=0) / rates[~ones].mean(axis=0))
    return LanguageModel(languages, codes, weights)


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row of margins, and its share of the fit of all codewords."""
    used = np.abs(model.codes.sum(axis=0)) < len(model.codes)
    losses = np.logaddexp(0, -margins[:, None, used] * model.codes[None, :, used]).sum(axis=2)
    fits = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return losses.argmin(axis=1), fits.max(axis=1) / fits.sum(axis=1)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", ambiguous_below: float = 0.6) -> DataFrame:
    """``docs`` without its texts, plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Whole texts are read.  A text that is null or has no letter, or any text if
    the model knows no language, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType()),
    ]

    def start():
        model = shared.value

        def work(texts):
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            lettered = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))] if model.languages else []
            for at in range(0, len(lettered), 64):  # few texts at a time keep the n-grams' weights small
                some = lettered[at : at + 64]
                grams, starts = ngrams([texts[i] for i in some])
                ends = np.append(starts[1:], len(grams))
                sums = np.stack([np.add.reduceat(w[grams], starts) for w in model.weights.T], axis=1)
                # N-grams overlap, so their evidence counts by the root of their number.
                best, fit_share = decode(model, 4 * sums / np.sqrt(ends - starts)[:, None])
                for i, b, s in zip(some, best, fit_share):
                    names[i], scores[i] = model.languages[b], float(s)
            return [names, scores, [s < ambiguous_below for s in scores]]

        return work

    return with_text_columns(docs, text, fields, start, keep_text=False)


def held_out(key: Column) -> Column:
    """Whether a document belongs to the quarter that is never fitted on."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by a model fitted on three quarters of them."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    )
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model)
