"""Find the vectors with the largest inner product along Hilbert curves.

Vectors are grouped by length, each group up to twice as long as its shortest
one, and every query searches all groups. Within a group an extra coordinate gives
all vectors the same length, so that the largest inner product becomes the smallest
angle; a few very long vectors thus never crowd the others together. Several random projections to few
dimensions, each shifted, are ordered along a Hilbert curve. Every order is cut
into blocks of equal numbers of vectors; a query is compared with the blocks
around its own place on each curve, by matrix products, and the candidates of
all curves are ranked by their exact inner products.

How far a query must look depends on the vectors. ``share`` is the part of each
curve it sees; the default finds over nine tenths of the true neighbours even
among vectors without any clusters, at the price of work that grows with queries
times vectors. Clustered vectors need much less.

Vectors that are null, zero, or hold nulls, NaN or infinities take no part. Of
equal vectors only as many with the smallest ids are searched as can be
returned. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS, BITS, TIE_BITS = 5, 8, 20


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each line of cell coordinates, which
    have ``bits`` bits."""
    x = cells.astype(np.int64).T.copy()
    n, level = len(x), 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, level = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where((x[n - 1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= turn
    out = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def curve_keys(vectors: np.ndarray, longest: np.ndarray | None, curves: int, seed: int = 5) -> np.ndarray:
    """Place on every curve of each line of ``vectors``. With ``longest``, the
    largest norm in each one's group, they are candidates, without it queries."""
    norms = np.linalg.norm(vectors, axis=1)
    if longest is None:
        full = np.c_[vectors / norms[:, None], np.zeros(len(vectors))]
    else:
        full = np.c_[vectors, np.sqrt(np.maximum(longest ** 2 - norms ** 2, 0))] / longest[:, None]
    rng, out = np.random.default_rng(seed), np.empty((len(vectors), curves), np.int64)
    for curve in range(curves):
        axes = np.linalg.qr(rng.normal(size=(full.shape[1], min(DIMENSIONS, full.shape[1]))))[0]
        # most projections lie within three standard deviations; the shift moves the cell borders
        place = full @ axes * math.sqrt(full.shape[1]) / 8 + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])
        out[:, curve] = hilbert_index(np.clip(place * 2 ** BITS, 0, 2 ** BITS - 1), BITS)
    return out


def nearest(vectors: DataFrame, is_query: str, k: int = 20, curves: int = 12, share: float = 0.2,
            block_rows: int = 4000, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``
    for the rows that the SQL condition ``is_query`` selects, against all others."""
    usable = (F.col("v").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.expr(is_query).alias("asks")).where(usable)
    copies = Window.partitionBy("v").orderBy("id")
    candidates = rows.select("id", "v").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    # half a step aside, so that vectors of length 1 share a group however they are rounded
    candidates = candidates.select("id", "v", F.coalesce(F.floor(F.log2(norm) + 0.5), F.lit(0)).cast("int").alias("size"))
    groups = candidates.groupBy("size").agg(F.max(norm).alias("longest"), F.count("*").alias("count")).orderBy("size").collect()
    longest = {g["size"]: g["longest"] for g in groups}
    blocks = {g["size"]: max(1, math.ceil(g["count"] / block_rows)) for g in groups}

    def placed(of: DataFrame, are_candidates: bool) -> DataFrame:
        def run(batches):
            for batch in batches:
                lengths = batch["size"].map(longest).to_numpy(float) if are_candidates else None
                keys = curve_keys(np.stack(batch["v"].to_numpy()), lengths, curves)
                ties = (batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TIE_BITS)
                yield pd.DataFrame({"id": batch["id"], "v": batch["v"], "size": batch["size"],
                                    "keys": list((keys << TIE_BITS) | ties.astype(np.int64)[:, None])})
        return (of.select("id", "v", "size").mapInPandas(run, "id long, v array<double>, size int, keys array<long>")
                .select("id", "v", "size", F.posexplode("keys").alias("curve", "key")))

    places = placed(candidates, True)
    cut = {size: n for size, n in blocks.items() if n > 1}
    cuts = {}
    if cut:
        borders_of = [F.percentile_approx(F.when(F.col("size") == size, F.col("key")), F.lit([i / n for i in range(1, n)]),
                                          F.lit(max(10_000, 20 * n))).alias(str(size)) for size, n in cut.items()]
        cuts = {(size, r["curve"]): r[str(size)] for r in places.groupBy("curve").agg(*borders_of).collect() for size in cut}
    borders = F.create_map(*[x for size in blocks or [0] for c in range(curves) for x in (
        F.lit(f"{size}:{c}"), F.array(*map(F.lit, cuts.get((size, c)) or [2**62])))])
    block = F.size(F.filter(borders[F.concat_ws(":", "size", "curve")], lambda border: border < F.col("key")))
    searched = F.array(*[F.struct(F.lit(size).alias("size"), F.lit(n).alias("blocks"), F.lit(math.ceil(share * n / 2)).alias("reach"))
                         for size, n in (blocks or {0: 1}).items()])
    lo = F.greatest(F.lit(0), F.least(F.col("block") - F.col("reach"), F.col("blocks") - 1 - 2 * F.col("reach")))
    hi = F.least(F.col("blocks") - 1, F.greatest(F.col("block") + F.col("reach"), 2 * F.col("reach")))
    # a group of one block is the same on every curve: each query sees it on one of them
    asked = (placed(rows.where("asks").withColumn("size", F.lit(0)), False)
             .select("id", "v", "curve", "key", F.explode(searched).alias("in")).select("id", "v", "curve", "key", "in.*")
             .where((F.col("blocks") > 1) | (F.col("curve") == F.pmod("id", F.lit(curves))))
             .withColumn("block", block).select("id", "v", "size", "curve", F.explode(F.sequence(lo, hi)).alias("block")))

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        others = others.sort_values("id")
        ids, table = others["id"].to_numpy(), np.stack(others["v"].to_numpy())
        found = []
        for lo in range(0, len(queries), 1000):
            part = queries.iloc[lo: lo + 1000]
            own = part["id"].to_numpy()
            scores = np.stack(part["v"].to_numpy()) @ table.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({"query_id": np.repeat(own, top.shape[1]), "id": ids[top].ravel(),
                                       "score": np.take_along_axis(scores, top, 1).ravel()}))
        out = pd.concat(found)
        return out[out["score"] > -np.inf]

    found = (asked.groupBy("size", "curve", "block")
             .cogroup(places.withColumn("block", block).groupBy("size", "curve", "block"))
             .applyInPandas(compare, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(vector_id), "score"))
