"""The nearest rows to each of a set of query rows, by exact distances.

The rows are dealt to cells: boxes of near points, with about as many rows each however many there are.  The rows in a query's own
cell show how far its nearest ones can be at most, and only the cells that reach so near are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import work_root

#: Rows in a cell, about; sampled rows for each cell, and at most, by which the cells are cut; distances that a task holds.
CELL_ROWS, CELL_SAMPLE, MOST_SAMPLED, DISTANCES = 2_000, 50, 500_000, 4_000_000


class Cells:
    """Boxes that fill the space, made by halving a sample of points across its widest side again and again."""

    def __init__(self, sample: np.ndarray, most: int):
        self.axis, self.cut, self.child, self.low, self.high = [0], [np.inf], [0], [np.full(sample.shape[1], -np.inf)], [np.full(sample.shape[1], np.inf)]
        level = [(0, sample)]
        self.depth = 0
        while level:
            below = []
            for node, points in level:
                widths = np.ptp(points, axis=0) if len(points) > most else np.zeros(1)
                if not widths.max() > 0:
                    continue
                axis = int(widths.argmax())
                values = points[:, axis]
                cut = np.median(values)
                cut = cut if cut < values.max() else values[values < cut].max()
                self.axis[node], self.cut[node], self.child[node] = axis, cut, len(self.axis)
                for side, part in enumerate((points[values <= cut], points[values > cut])):
                    low, high = self.low[node].copy(), self.high[node].copy()
                    (high, low)[side][axis] = cut
                    below.append((len(self.axis), part))
                    for known, new in ((self.axis, 0), (self.cut, np.inf), (self.child, 0), (self.low, low), (self.high, high)):
                        known.append(new)
            level, self.depth = below, self.depth + bool(below)
        self.axis, self.cut, self.child, self.low, self.high = map(np.array, (self.axis, self.cut, self.child, self.low, self.high))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            node = np.where(self.child[node] > 0, self.child[node] + right, node)
        return node

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of points and the cells that come as near to them as ``reach``."""
        who, node = np.arange(len(points)), np.zeros(len(points), int)
        found = [(who[:0], node[:0])]
        while len(who):
            ends = self.child[node] == 0
            found.append((who[ends], node[ends]))
            who, node = np.repeat(who[~ends], 2), (self.child[node[~ends], None] + [0, 1]).ravel()
            gap = np.maximum(np.maximum(self.low[node] - points[who], points[who] - self.high[node]), 0)
            near = np.sqrt((gap ** 2).sum(axis=1)) <= reach[who]
            who, node = who[near], node[near]
        return np.concatenate([w for w, _ in found]), np.concatenate([n for _, n in found])


def _best(queries: pd.DataFrame, rows: pd.DataFrame, features: list[str], name: str, order: str, keep: int, decimals: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The ``keep`` nearest rows of one cell for each query, and how far the last of them is (infinite if there are fewer)."""
    rows = rows.sort_values([name, order], na_position="first", ignore_index=True)
    names = pd.factorize(pd.concat([queries[name], rows[name]]), use_na_sentinel=False)[0]
    points, others = queries[features].to_numpy(np.float64), rows[features].to_numpy(np.float64)
    found, reach = [], np.full(len(queries), np.inf)
    for at in range(0, len(queries) if len(rows) else 0, step := max(1, DISTANCES // max(1, len(rows)))):
        distance = np.zeros((len(points[at:at + step]), len(rows)))
        for k in range(len(features)):
            distance += (points[at:at + step, k, None] - others[:, k]) ** 2
        distance = np.round(np.sqrt(distance), decimals)
        distance[names[at:at + step][:len(distance), None] == names[len(queries):]] = np.inf
        # Whatever is as near as the last that is kept may still win by its name.
        last = min(keep, len(rows)) - 1
        bar = np.partition(distance, last, axis=1)[:, last]
        query, row = np.nonzero((distance <= bar[:, None]) & (distance < np.inf))
        new = pd.DataFrame({"query": query + at, "row": row, "distance": distance[query, row]}).sort_values(["query", "distance", "row"])
        found.append(new.groupby("query").head(keep))
        if len(rows) >= keep:
            reach[at:at + step] = bar
    best = pd.concat(found) if found else pd.DataFrame({"query": [], "row": [], "distance": []})
    query, row = best["query"].to_numpy(int), best["row"].to_numpy(int)
    return pd.DataFrame({"name": queries[name].to_numpy()[query], "found_name": rows[name].to_numpy()[row], "found_order": rows[order].to_numpy()[row],
                         "distance": best["distance"].to_numpy(float)}), reach


def _deal(rows: DataFrame, cells_of: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """``rows`` with the ``_cell`` or cells that ``cells_of`` gives them."""

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(cells_of, batches)

    return rows.mapInPandas(dealt, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes if c != "_reach") + ", _cell int")


def nearest_rows(queries: DataFrame, rows: DataFrame, features: Sequence[str], name: str, order: str, keep: int, decimals: int = 9) -> DataFrame:
    """For each query (``name`` and ``features``) the ``keep`` nearest ``rows`` with another name: name, rank, found_name, found_order, distance.

    Distances are Euclidean and rounded; ties go to the smaller name, then to the smaller ``order``.  A query is compared with
    the rows of a few cells, so the work grows with the number of queries and of rows, not with their product.
    """
    work_root(rows.sparkSession)  # the checkpoint below needs the shared folder
    if not features:
        features, queries, rows = ["_same"], queries.withColumn("_same", F.lit(0.0)), rows.withColumn("_same", F.lit(0.0))
    features = list(features)
    # Of rows at one point, each name's first ones and twice as many in all are enough, whichever name a query leaves out.
    rows = rows.select(name, order, *features)
    rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*features, name).orderBy(order))).where(F.col("_n") <= keep).drop("_n")
    rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*features).orderBy(name, order))).where(F.col("_n") <= 2 * keep).drop("_n").checkpoint()
    wanted = min(MOST_SAMPLED, (count := rows.count()) * CELL_SAMPLE // CELL_ROWS)
    sample = rows.select(*features).sample(min(1.0, wanted / max(1, count)), seed=1).limit(2 * MOST_SAMPLED).toPandas().to_numpy(np.float64)
    cells = Cells(sample, CELL_SAMPLE)

    def own(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(_cell=cells.of(batch[features].to_numpy(np.float64)))

    def near(batch: pd.DataFrame) -> pd.DataFrame:
        # Rounded distances may be too small by half of their last digit.
        who, cell = cells.within(batch[features].to_numpy(np.float64), batch["_reach"].to_numpy(np.float64) + 10.0 ** -decimals)
        return batch.drop(columns="_reach").iloc[who].assign(_cell=cell)

    def reach(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return asked.drop(columns="_cell").assign(_reach=_best(asked, there, features, name, order, keep, decimals)[1])

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return _best(asked, there, features, name, order, keep, decimals)[0]

    queries, dealt = queries.select(name, *features), _deal(rows, own)
    asked = ", ".join(f"`{c}` {t}" for c, t in queries.dtypes)
    bounded = _deal(queries, own).groupBy("_cell").cogroup(dealt.groupBy("_cell")).applyInPandas(reach, f"{asked}, _reach double")
    found = _deal(bounded, near).groupBy("_cell").cogroup(dealt.groupBy("_cell")).applyInPandas(
        search, f"name string, found_name string, found_order {rows.schema[order].dataType.simpleString()}, distance double")
    rank = F.row_number().over(Window.partitionBy("name").orderBy("distance", "found_name", "found_order"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)
