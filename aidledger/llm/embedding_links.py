"""Near copies among embeddings: tile products of 8-bit vectors with proven error bounds.

Vectors of a label are dealt into blocks, and each pair of blocks is one tile.
A tile multiplies the vectors rounded to 8 bits.  As each vector's rounding error
is known, so is how far a product can be off, and only pairs that may reach the
threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.llm.components import components
from aidledger.llm.corpus import read_table, written

# About this many vectors make a block; a tile holds two blocks.
BLOCK_ROWS = 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the step of each, and the length of what rounding took."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / step).astype("i1")
    return small, step[:, 0], np.linalg.norm(unit - small * step, axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` (unit vectors in double precision) whose product is ``least`` or more."""
    (qx, sx, ex), (qy, sy, ey) = quantised(x), quantised(y)
    product = np.zeros((len(x), len(y)))
    for at in range(0, x.shape[1], 1024):  # sums of so few products are exact in single precision
        product += qx[:, at : at + 1024].astype("f4") @ qy[:, at : at + 1024].astype("f4").T
    # x.y = (sx qx + ex).(sy qy + ey), where sy qy is at most 1 + |ey| long and x is 1 long.
    bound = ex[:, None] * (1 + ey) + ey + 1e-9
    i, j = np.nonzero(product * sx[:, None] * sy + bound >= least)
    sure = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        some = slice(at, at + (1 << 16))
        sure[some] = np.einsum("ij,ij->i", x[i[some]], y[j[some]]) >= least
    return i[sure], j[sure]


def tile_links(tile: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each vector with links in the tile: how many vectors it links to, and a vector it is joined with."""
    vectors = np.stack(tile["embedding"].to_numpy()).astype("f8")
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies, block = (tile[c].to_numpy() for c in ("vec_id", "copies", "block"))
    one, two = np.flatnonzero(block == tile["low"].iloc[0]), np.flatnonzero(block == tile["high"].iloc[0])
    i, j = close_pairs(vectors[one], vectors[two], least)
    i, j = one[i], two[j]
    if tile["low"].iloc[0] == tile["high"].iloc[0]:
        i, j = i[i != j], j[i != j]  # both orders of each pair are there
        links = np.bincount(i, copies[j], len(ids))
    else:
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    joined = ids.copy()
    while True:  # the smallest id in reach within the tile stands for all links there
        before = joined.copy()
        np.minimum.at(joined, i, before[j])
        np.minimum.at(joined, j, before[i])
        if (joined == before).all():
            break
    some = links > 0
    return pd.DataFrame({"vec_id": ids[some], "links": links[some].astype("i8"), "joined": joined[some]})


def near_copies(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding``, ``label``.

    Vectors of one label and one length link if their cosine is ``least`` or
    more.  Vectors that are null or zero, hold null or non-finite components or
    have no label link with nothing.  Equal vectors are compared once, and count
    as often as they occur.  A component's smallest id is the one kept.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0)
    )
    same = ["label", "digest_a", "digest_b"]
    digests = {"digest_a": F.xxhash64("embedding"), "digest_b": F.xxhash64(F.lit(1), "embedding")}
    keyed = vectors.where(usable).withColumns(digests)
    distinct = keyed.groupBy(*same).agg(
        F.min("vec_id").alias("owner"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")
    )
    distinct = written(distinct.withColumn("length", F.size("embedding")), "vectors")

    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = distinct.join(sizes, ["label", "length"]).withColumn("block", F.pmod(F.xxhash64("owner"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label",
        "length",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        F.col("owner").alias("vec_id"),
        "copies",
        "embedding",
    )
    found = tiles.groupBy("label", "length", "low", "high").applyInPandas(
        lambda tile: tile_links(tile, least), "vec_id long, links long, joined long"
    )
    found = written(found, "vector-links")
    groups = components(found.where("vec_id != joined"), "vec_id", "joined")
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    owners = distinct.select(*same, "owner", "copies").join(linked.withColumnRenamed("vec_id", "owner"), "owner", "left")
    owners = owners.select(
        *same,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "owner").alias("component_id"),
    )
    placed = keyed.select("vec_id", *same).join(owners, same).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the embeddings, and which one of each group to keep."""
    return near_copies(read_table(spark, root, "embeddings"))
