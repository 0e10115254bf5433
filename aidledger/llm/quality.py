"""Document quality by hierarchical empirical Bayes.

A document's own evidence comes from a classifier over its words and word
shapes.  How good a site's documents are on the whole is evidence as well: the
share of good documents is estimated per host and per path below it, where
sites with few documents shrink toward the level above, and all hosts toward
the share in the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import islice
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidledger.llm.corpus import read_table, with_text_columns, written

# The classifier is fitted on about this many labelled documents at most.
FITTED_DOCUMENTS = 20_000
# It uses at most so many words and shapes: those that tell most.
MOST_FEATURES = 5_000
# A feature counts if good and bad documents hold it in shares this many standard errors apart.
SURE = 5.0

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_SHAPES = bytes(
    65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256)
)
_shorten = re.compile(rb"(.)\1+").sub


def features(text: str) -> set[bytes]:
    """A text's distinct words in lower case, token shapes after a colon, and two shares in tenths.

    In a shape, capitals are ``A``, other letters ``a`` and digits ``0``, and
    repeated characters count once: ``WOW!!`` has the shape ``A!``.  The shares
    are those of words that repeat the word before them (after ``=``) and of
    words among all tokens (after ``/``), as tables and symbols lower it.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words, tokens = raw.translate(_WORDS).split(), raw.translate(_SHAPES).split()
    found = {b":" + _shorten(rb"\1", s) for s in set(tokens)}
    found = {s for s in found if len(s) <= 16}
    if words:
        found.add(b"=%d" % (10 * sum(map(eq, words, islice(words, 1, None))) // len(words)))
        found.add(b"/%d" % min(10, 10 * len(words) // max(1, len(tokens))))
    return found.union(words)


def fit(labelled: DataFrame, text: str, good: str, most: int = FITTED_DOCUMENTS) -> dict[bytes, float]:
    """Log-odds of a good document for each telling feature; ``b""`` holds those of any document.

    ``labelled`` has a text and a boolean ``good``; about ``most`` rows, chosen
    by a hash of the text, are used.  Rows where either is null are not.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(good).alias("good")).dropna()
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for body, is_good in zip(batch.column(0), batch.column(1)):
                is_good = is_good.as_py()
                found.update((f, is_good) for f in features(body.as_py()))
                found[b"", is_good] += 1
        keys = list(found)
        for at in range(0, len(keys), 50_000):
            some = keys[at : at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _ in some], "binary"),
                    pa.array([found[k] if k[1] else 0 for k in some], "int64"),
                    pa.array([0 if k[1] else found[k] for k in some], "int64"),
                ],
                ["feature", "in_good", "in_bad"],
            )

    counts = (
        chosen.repartition(8)  # the sample is bounded
        .mapInArrow(count, "feature binary, in_good long, in_bad long")
        .groupBy("feature")
        .agg(F.sum("in_good").alias("in_good"), F.sum("in_bad").alias("in_bad"))
    )
    counts = written(counts, "quality-features")
    every = counts.where(F.length("feature") == 0).first()
    if every is None:
        return {b"": 0.0}
    n_good, n_bad = every["in_good"], every["in_bad"]
    odds = F.log((F.col("in_good") + 0.5) / (n_good + 1.0)) - F.log((F.col("in_bad") + 0.5) / (n_bad + 1.0))
    # How far the two shares lie apart, measured by what chance would give if they were one.
    pooled = (F.col("in_good") + F.col("in_bad")) / (n_good + n_bad)
    error = F.sqrt(pooled * (1 - pooled) * (1 / (n_good + 0.5) + 1 / (n_bad + 0.5)) + 1e-12)
    apart = F.abs(F.col("in_good") / (n_good + 0.5) - F.col("in_bad") / (n_bad + 0.5))
    telling = (
        counts.where(F.length("feature") > 0)
        .select("feature", odds.alias("odds"), (apart / error).alias("sure"))
        .where(F.col("sure") >= SURE)
        .orderBy(F.desc("sure"), "feature")
        .limit(MOST_FEATURES)
    )
    weights = {bytes(r["feature"]): r["odds"] for r in telling.collect()}
    return weights | {b"": math.log((n_good + 0.5) / (n_bad + 0.5))}


def with_evidence(docs: DataFrame, weights: dict[bytes, float], text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``evidence``: the classifier's log-odds that the document is good.

    A null text counts as empty and has only the corpus-wide odds.
    """

    def start():
        known = weights.keys()

        def work(texts):
            return [[weights[b""] + sum(weights[f] for f in known & features(t)) for t in texts]]

        return work

    return with_text_columns(docs, text, [T.StructField("evidence", T.DoubleType())], start, keep_text)


def shrunk_share(shares: DataFrame, prior: Column | str, name: str) -> Column:
    """The posterior share of good documents of a site, given the share one level up.

    The prior weighs as many documents as the spread between the sites suggests,
    found by the method of moments: the more alike they are, the more it weighs.
    """
    prior = F.col(prior) if isinstance(prior, str) else prior
    base = prior * (1 - prior)
    spread = shares.select(
        F.sum(F.pow(F.col("good") / F.col("n") - prior, 2) * F.col("n")).alias("between"),
        F.sum(base).alias("within"),
        F.sum(base * F.col("n")).alias("scale"),
    ).first()
    between, within, scale = (spread[k] or 0.0 for k in ("between", "within", "scale"))
    variance = max((between - within) / scale, 1e-4) if scale else 1e-4
    weight = max(1 / variance - 1, 1.0)
    return ((F.col("good") + weight * prior) / (F.col("n") + weight)).alias(name)


def _odds(share: Column) -> Column:
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(share / (1 - share))


def judge(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    """``docs`` plus ``p_good``: evidence of the document, its path and its host combined.

    ``docs`` has the column ``evidence``.  A null host or path is a site of its
    own.  Site shares are sums of per-document probabilities, so a hot host
    reaches the shuffle as one row per task.
    """
    # These names only live inside this function; columns of docs are untouched.
    sites = docs.withColumns(
        {"_host": F.coalesce(host.cast("string"), F.lit("")), "_path": F.coalesce(path.cast("string"), F.lit(""))}
    )
    likely = 1 / (1 + F.exp(-F.col("evidence")))
    paths = sites.groupBy("_host", "_path").agg(F.sum(likely).alias("good"), F.count(F.lit(1)).alias("n"))
    paths = written(paths, "quality-sites")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    share = (total["good"] / total["n"]) if total["n"] else 0.5
    hosts = paths.groupBy("_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    hosts = hosts.select("_host", shrunk_share(hosts, F.lit(share), "_host_share"))
    below = paths.join(hosts, "_host")
    below = below.select("_host", "_path", shrunk_share(below, "_host_share", "_share"))
    site = _odds(F.col("_share")) - _odds(F.lit(share))
    return (
        sites.join(below, ["_host", "_path"])
        .withColumn("p_good", 1 / (1 + F.exp(-F.col("evidence") - site)))
        .drop("_host", "_path", "_share")
    )


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with ``good``: of good quality and not toxic.  A missing mark is no fault."""
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    marks = labels.where(F.col("quality").isNotNull() | F.col("toxic").isNotNull())
    share = min(1.0, 1.5 * FITTED_DOCUMENTS / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    marks = marks.groupBy("doc_id").agg(F.max(bad).alias("bad")).select("doc_id", (~F.col("bad")).alias("good"))
    # At most 1.5 * FITTED_DOCUMENTS rows or so are left, which bounds the broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "good")


def good_documents(docs: DataFrame, labels: DataFrame, keep_text: bool = True, least: float = 0.5) -> DataFrame:
    """The documents that are good with a probability of ``least`` or more, with ``evidence`` and ``p_good``.

    The host is the column ``source`` and the path below it the column ``lang``.
    Documents without text have only their site's evidence.
    """
    weights = fit(labelled_documents(docs, labels), "text", "good")
    scored = written(with_evidence(docs, weights, "text", keep_text), "quality-evidence")
    return judge(scored, F.col("source"), F.col("lang")).where(F.col("p_good") >= least)


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """The documents worth training on, with the odds that say so."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return good_documents(docs, read_table(spark, root, "labels"), keep_text=False)
