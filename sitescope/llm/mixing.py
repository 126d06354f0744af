"""Mix sources of documents to target weights by balanced sampling.

Every source has a target number of words; a document of the source is taken
``target / size of the source`` times on average. Documents that hold a visible part
of their source are decided first, longest first; what each takes above or below
its share changes the chances of all after it. Of the others, whole copies are certain,
and whether one gets one more is drawn with the cube method: the fractional
inclusion probabilities of a group of documents move through the null space of
two constraints, the expected number of documents and the expected number of
words, until all but two are 0 or 1. So the totals of each group stay as they
were, up to its last two documents. What groups leave open is pooled into new
groups of the same source, level by level, until one small group per source
decides the rest.

Groups are cut by a hash of the document id, so a source of any size is spread
over many tasks, and a rerun gives the same mix. Null and empty texts have size
0 and are never counted. Rows that repeat a document id are drawn separately.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 2_000
# A document is long above this part of its source's target, and of its source's size.
LONG_OF_TARGET, LONG_OF_SOURCE = 1 / 400, 1 / 4_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3),
                   most: float = 3.0) -> dict[str | None, float]:
    """Target words per source. Sources in code point order, null last, weigh
    ``weights`` in turn and share the total of all sizes; a target stops at
    ``most`` times the source's size, and the excess is shared again by weight
    until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), [s for s in order]
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        for s in full:
            targets[s] = most * sizes[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
    return targets


def flight(chances: np.ndarray, sizes: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sum and the expected total of
    ``sizes``; two stay open at most, and with ``land`` none."""
    rng = np.random.default_rng(seed)
    p = chances.astype(float).tolist()
    open_: list[int] = []

    def move(ways: list[float]) -> None:
        up = min(((1 - p[i]) / w if w > 0 else -p[i] / w) for i, w in zip(open_, ways) if w)
        down = min((p[i] / w if w > 0 else (p[i] - 1) / w) for i, w in zip(open_, ways) if w)
        step = up if rng.random() * (up + down) < down else -down
        for i, w in zip(open_, ways):
            p[i] += step * w
            if w and (p[i] < 1e-9 or p[i] > 1 - 1e-9):
                p[i] = float(round(p[i]))
        open_[:] = [i for i in open_ if 0 < p[i] < 1]

    for i, chance in enumerate(p):
        if 0 < chance < 1:
            open_.append(i)
        if len(open_) == 3:
            a, b, c = (float(sizes[k]) for k in open_)
            move([c - b, a - c, b - a] if a != b or b != c else [1.0, -1.0, 0.0])
    while land and open_:
        move([1.0, -1.0] if len(open_) == 2 else [1.0])
    return np.array(p)


def decide_long(sizes: np.ndarray, target: float, source_size: int, most: float, seed: int) -> list[int]:
    """Copies of each of the longest documents of a source, given longest first, so that the
    documents after it can still make up the ``target``."""
    rng, copies = np.random.default_rng(seed), []
    for size in sizes.tolist():
        rate = min(max(target / source_size, 0.0), most)
        low = math.floor(rate)
        drawn = low + (rng.random() < rate - low)
        source_size -= size

        def missed(taken: int) -> float:
            left = target - taken * size
            return max(-left, left - most * source_size, 0.0)

        copies.append(min((c for c in (drawn, low, low + 1) if c <= most), key=missed))   # the first, if equal
        target -= copies[-1] * size
    return copies


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
                seed: int = 7, document: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Return, per row of ``documents``, its id, ``size`` in words,
    ``source_size``, the source's ``target`` and the number of ``copies`` that
    the mix takes of it (0 to ``most``). ``size * copies`` summed over a source
    comes near its target. One total per source is brought to the driver.
    """
    sized = documents.select(
        document, F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    totals = {r["source"]: (r["words"], r["rows"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    if not totals:
        return sized.select(document, "size", F.lit(0).cast("long").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).alias("copies"))
    targets = source_targets({s: words for s, (words, _) in totals.items()}, weights, most)
    groups = {s: math.ceil(rows / GROUP_ROWS) for s, (_, rows) in totals.items()}

    def per_source(**columns: dict[str | None, float]) -> DataFrame:
        """A small table of these values for every source, ``of``."""
        rows = [(s, *(float(values[s]) for values in columns.values())) for s in totals]
        return F.broadcast(documents.sparkSession.createDataFrame(
            rows, "of string, " + ", ".join(f"{name} double" for name in columns)))

    same = F.col("source").eqNullSafe(F.col("of"))
    id_type = documents.schema[document].dataType.simpleString()
    schema = f"`{document}` {id_type}, source string, size long, copies int, chance double"

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "spread", document], ascending=[False, True, True], kind="stable")
        first = rows.iloc[0]
        rows["copies"] = decide_long(rows["size"].to_numpy(), first["target"], int(first["source_size"]), most,
                                     int(first["spread"]) % 2**32)
        return rows.assign(chance=0.0)[[document, "source", "size", "copies", "chance"]]

    sizes = {s: words for s, (words, _) in totals.items()}
    limits = {s: max(targets[s] * LONG_OF_TARGET, sizes[s] * LONG_OF_SOURCE) for s in totals}
    known = sized.join(per_source(source_size=sizes, target=targets, longest=limits), same)
    settled = (known.where("size > longest").withColumn("spread", F.xxhash64(F.col(document), F.lit(seed)))
               .groupBy("source").applyInPandas(decide, schema).checkpoint())
    rates = {s: targets[s] / sizes[s] if sizes[s] else 0.0 for s in totals}
    for row in settled.groupBy("source").agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        left = sizes[row["source"]] - row["words"]
        rates[row["source"]] = min(max((targets[row["source"]] - row["taken"]) / left, 0.0), most) if left else 0.0

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        # longest first, so that what stays open to the end is short
        rows = rows.sort_values(["size", "spread", document], ascending=[False, True, True], kind="stable")
        rows["chance"] = flight(rows["chance"].to_numpy(), rows["size"].to_numpy(),
                                int(rows["spread"].iloc[0]) % 2**32, bool(rows["groups"].iloc[0] == 1))
        return rows[[document, "source", "size", "copies", "chance"]]

    pending = known.where("size <= longest").drop("of").join(per_source(rate=rates), same).select(
        document, "source", "size", F.floor("rate").cast("int").alias("copies"),
        (F.col("rate") - F.floor("rate")).alias("chance"))
    level = 0
    while True:
        spread = F.xxhash64(F.col(document), F.lit(seed + level))
        drawn = (pending.join(per_source(groups=groups), same).withColumn("spread", spread)
                 .groupBy("source", F.pmod("spread", F.col("groups").cast("long")).alias("part"))
                 .applyInPandas(draw, schema).checkpoint())
        if max(groups.values()) == 1:
            settled = settled.unionByName(drawn)
            break
        settled = settled.unionByName(drawn.where("chance in (0, 1)"))
        pending = drawn.where("chance not in (0, 1)")
        groups = {s: 1 if n == 1 else math.ceil(2 * n / GROUP_ROWS) for s, n in groups.items()}
        level += 1
    return (settled.join(per_source(source_size=sizes, target=targets), same)
            .select(document, "size", F.col("source_size").cast("long").alias("source_size"), "target",
                    (F.col("copies") + F.col("chance").cast("int")).alias("copies")))
