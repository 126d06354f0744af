"""Exact searches in space: nearest points and totals within a radius.

A k-d tree cuts the points of each group into leaves of about ``LEAF_ROWS`` points. It is
grown on a sample, which decides only how even the leaves are, and is small enough for
every task to hold with the box and the totals of each node. A search is sent to the leaves
whose boxes it can reach, and each leaf meets its searches in a task of its own. So a search
costs a few leaves, however many points there are.

Groups are few, such as categories. Points and searches have the columns ``group`` and the
coordinates, none of them null; searches also have an ``id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_ROWS = 2000
SAMPLE_ROWS = 400_000     # points that the borders of the leaves are taken from, at most about
TASK_SEARCHES = 20_000    # searches that meet a leaf in one task, about
BLOCK = 1_000_000         # distances computed at a time


class Tree:
    """Nodes of the trees of all groups; the children of a node are ``left`` and ``left + 1``."""

    def __init__(self, samples: dict[object, np.ndarray], least: int):
        """Cut each sample at medians of its widest coordinate into parts of at least ``least`` rows."""
        self.roots = {group: i for i, group in enumerate(samples)}
        parts, nodes = list(samples.values()), []
        for part in parts:   # grows as parts are cut
            widths = np.ptp(part, axis=0) if len(part) >= 2 * least else np.zeros(1)
            widest = int(widths.argmax())
            if not widths[widest] > 0:
                nodes.append((0, np.inf, -1))
                continue
            column = part[:, widest]
            cut = np.partition(column, len(part) // 2 - 1)[len(part) // 2 - 1]
            if cut == column.max():
                cut = column[column < cut].max()
            nodes.append((widest, cut, len(parts)))
            parts += [part[column <= cut], part[column > cut]]
        self.axis, self.cut, self.left = (np.array(c) for c in zip(*nodes))

    def measure(self, leaves: pd.DataFrame, axes: int) -> None:
        """Set the box, number and total value of the points below each node from those of the leaves."""
        size = len(self.left)
        self.low, self.high = np.full((size, axes), np.inf), np.full((size, axes), -np.inf)
        self.count, self.total = np.zeros(size), np.zeros(size)
        at = leaves["leaf"].to_numpy()
        self.low[at], self.high[at] = (leaves[[f"{end}_{i}" for i in range(axes)]].to_numpy(float) for end in ("low", "high"))
        self.count[at], self.total[at] = leaves["n"], leaves["total"].fillna(0)
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            below = slice(self.left[node], self.left[node] + 2)
            self.low[node], self.high[node] = self.low[below].min(0), self.high[below].max(0)
            self.count[node], self.total[node] = self.count[below].sum(), self.total[below].sum()

    def leaf_of(self, at: np.ndarray, x: np.ndarray, least: int = 0) -> np.ndarray:
        """The leaf below each root ``at`` that ``x`` falls into, or the last node on the way
        there with at least that many points."""
        at, moving = at.copy(), np.arange(len(at))
        while len(moving := moving[self.left[at[moving]] >= 0]):
            node = at[moving]
            below = self.left[node] + (x[moving, self.axis[node]] > self.cut[node])
            if least:
                enough = self.count[below] >= least
                moving, below = moving[enough], below[enough]
            at[moving] = below
        return at

    def farthest2(self, at: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Square of the distance from ``x`` to the farthest corner of a node's box."""
        return (np.maximum(x - self.low[at], self.high[at] - x) ** 2).sum(1)

    def reached(self, at: np.ndarray, x: np.ndarray, reach2: np.ndarray,
                inside2: float = -1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``x`` and the leaves below their roots ``at`` whose boxes are no farther than the
        root of ``reach2``. Nodes that lie within the root of ``inside2`` as wholes are left out
        and added up for each row: number and total value of their points."""
        rows, found = np.arange(len(x)), [np.zeros((0, 2), int)]
        count, total = np.zeros(len(x)), np.zeros(len(x))
        while len(rows):
            gaps = np.maximum(np.maximum(self.low[at] - x[rows], x[rows] - self.high[at]), 0)
            near = (gaps ** 2).sum(1) <= reach2[rows]
            rows, at = rows[near], at[near]
            whole = self.farthest2(at, x[rows]) <= inside2
            count += np.bincount(rows[whole], self.count[at[whole]], len(x))
            total += np.bincount(rows[whole], self.total[at[whole]], len(x))
            leaf = ~whole & (self.left[at] < 0)
            found.append(np.column_stack([rows[leaf], at[leaf]]))
            inner = ~whole & ~leaf
            rows, at = np.tile(rows[inner], 2), np.concatenate([self.left[at[inner]], self.left[at[inner]] + 1])
        return *np.concatenate(found).T, count, total


def squares(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances between all rows of ``x`` and ``y``, some rows of ``x`` at a time."""
    step = max(1, BLOCK // len(y))
    for first in range(0, len(x), step):
        some = slice(first, first + step)
        yield some, sum((a[some, None] - b) ** 2 for a, b in zip(x.T, y.T))


class Leaves:
    """``points`` dealt to leaves. They are read several times, so they should be stored."""

    def __init__(self, points: DataFrame, axes: Sequence[str], value: str | None = None, rows: int = LEAF_ROWS):
        self.axes, spark = list(axes), points.sparkSession
        sizes = {r["group"]: r["count"] for r in points.groupBy("group").count().collect()}
        share = min(1.0, SAMPLE_ROWS / max(sum(sizes.values()), 1))
        drawn = points.select("group", *[F.col(a).cast("double") for a in self.axes])
        drawn = (drawn.sample(share, seed=42) if share < 1 else drawn).toPandas()
        samples = {group: np.zeros((0, len(self.axes))) for group in sizes}
        samples.update({group: part[self.axes].to_numpy() for group, part in drawn.groupby("group")})
        tree = Tree(samples, max(1, round(rows * share / 2)))
        borders = spark.sparkContext.broadcast(tree)

        @F.pandas_udf("int")
        def leaf(group: pd.Series, x: pd.DataFrame) -> pd.Series:
            roots = group.map(borders.value.roots).to_numpy(int)
            return pd.Series(borders.value.leaf_of(roots, x.to_numpy(float)))

        self.points = points.withColumn("leaf", leaf("group", F.struct(*self.axes))).drop("group")
        tree.measure(self.points.groupBy("leaf").agg(
            F.count(F.lit(1)).alias("n"), F.sum(value or F.lit(0.0)).alias("total"),
            *[f(a).alias(f"{end}_{i}") for i, a in enumerate(self.axes) for end, f in (("low", F.min), ("high", F.max))],
        ).toPandas(), len(self.axes))
        self.tree = spark.sparkContext.broadcast(tree)

    def _sent(self, searches: DataFrame, send: Callable, columns: str = "") -> DataFrame:
        """The searches of groups with points, as ``send`` deals them to leaves. It gets the tree, a
        table of searches, their roots and coordinates."""
        tree, axes = self.tree, self.axes

        def sent(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for table in tables:
                table = table[table["group"].isin(list(tree.value.roots))]
                roots = table["group"].map(tree.value.roots).to_numpy(int)
                yield send(tree.value, table, roots, table[axes].to_numpy(float))

        kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in searches.schema]
        return searches.mapInPandas(sent, ", ".join([*kinds, "leaf int", *filter(None, [columns])]))

    def _meet(self, sent: DataFrame, answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """``answer`` for the searches and the points of each leaf; many searches share out over tasks."""
        parts = F.broadcast(sent.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / TASK_SEARCHES).cast("int").alias("parts")))
        here = sent.join(parts, "leaf").withColumn("part", F.pmod(F.hash("id"), "parts")).drop("parts")
        there = self.points.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        return here.groupBy("leaf", "part").cogroup(there.groupBy("leaf", "part")).applyInPandas(answer, schema)

    def nearest(self, searches: DataFrame, k: int, keep: Sequence[str]) -> DataFrame:
        """``id``, ``distance`` and the columns ``keep`` of the ``k`` points nearest to each search, of
        all if there are fewer, and some that are farther or as far as the last of them."""
        axes, searches = self.axes, searches.select("id", "group", *self.axes)

        def home(tree: Tree, table: pd.DataFrame, roots: np.ndarray, x: np.ndarray) -> pd.DataFrame:
            enough = tree.leaf_of(roots, x, k)
            bound = np.where(tree.count[enough] >= k, tree.farthest2(enough, x), np.inf)
            return table.assign(leaf=tree.leaf_of(roots, x), bound=bound)

        def bounded(table: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
            bound = table["bound"].to_numpy(float).copy()
            if len(points) >= k and len(table):
                for some, away2 in squares(table[axes].to_numpy(float), points[axes].to_numpy(float)):
                    bound[some] = np.minimum(bound[some], np.partition(away2, k - 1, axis=1)[:, k - 1])
            return table.assign(bound=bound)[["id", "group", *axes, "bound"]]

        def around(tree: Tree, table: pd.DataFrame, roots: np.ndarray, x: np.ndarray) -> pd.DataFrame:
            rows, leaves, *_ = tree.reached(roots, x, table["bound"].to_numpy() * (1 + 1e-9))
            return table.iloc[rows].assign(leaf=leaves)

        def found(table: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
            hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
            if len(table) and len(points):
                bound = table["bound"].to_numpy(float)
                for some, away2 in squares(table[axes].to_numpy(float), points[axes].to_numpy(float)):
                    row, point = np.nonzero(away2 <= bound[some, None])
                    hits.append((row + some.start, point, np.sqrt(away2[row, point])))
            rows, at, away = (np.concatenate(part) for part in zip(*hits))
            return points[list(keep)].iloc[at].reset_index(drop=True).assign(id=table["id"].to_numpy()[rows], distance=away)

        kinds = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in [*self.points.schema, *searches.schema]}
        first = self._sent(searches, home, "bound double").checkpoint()
        near = self._meet(first, bounded, ", ".join([*[kinds[c] for c in searches.columns], "bound double"]))
        return self._meet(self._sent(near, around).checkpoint(), found,
                          ", ".join([*[kinds[c] for c in keep], kinds["id"], "distance double"]))

    def within(self, searches: DataFrame, reach: float, value: str) -> DataFrame:
        """``id``, ``n`` and ``total``: the number of points at most ``reach`` away from each search and
        the sum of their values, in parts to be added up."""
        axes, searches = self.axes, searches.select("id", "group", *self.axes)

        def around(tree: Tree, table: pd.DataFrame, roots: np.ndarray, x: np.ndarray) -> pd.DataFrame:
            # a little less than the reach, so that rounding never counts a node wrongly
            rows, leaves, n, total = tree.reached(roots, x, np.full(len(x), (reach * (1 + 1e-9)) ** 2), (reach * (1 - 1e-9)) ** 2)
            whole = np.flatnonzero(n)
            return pd.concat([table.iloc[rows].assign(leaf=leaves, n=0.0, total=0.0),
                              table.iloc[whole].assign(leaf=-1, n=n[whole], total=total[whole])])

        def counted(table: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
            n, total = np.zeros(len(table)), np.zeros(len(table))
            if len(table) and len(points):
                values = points[value].fillna(0).to_numpy(float)
                for some, away2 in squares(table[axes].to_numpy(float), points[axes].to_numpy(float)):
                    inside = away2 <= reach ** 2
                    n[some], total[some] = inside.sum(1), inside @ values
            return pd.DataFrame({"id": table["id"], "n": n, "total": total})[n > 0]

        sent = self._sent(searches, around, "n double, total double").checkpoint()
        kind = searches.schema["id"].dataType.simpleString()
        return (self._meet(sent.where("leaf >= 0").drop("n", "total"), counted, f"id {kind}, n double, total double")
                .union(sent.where("leaf < 0").select("id", "n", "total")))
