"""The search for nearest rows: exact with many ties, and few rows are compared."""

import numpy as np
import pandas as pd

from dimforge.operators import nearest


def test_nearest_rows_equal_all_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 60)
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"who": [f"p{i}" for i in rng.integers(0, 90, 1500)], "year": rng.integers(0, 30, 1500),
                         "x": rng.integers(0, 12, 1500) / 3, "y": np.round(rng.normal(size=1500), 1)})
    rows.loc[:300, ["x", "y"]] = 1.0, 0.5
    queries = rows.drop_duplicates("who").assign(x=lambda q: q["x"] + 0.1)
    queries.iloc[0, 2:] = 40.0, -40.0
    found = nearest.nearest_rows(spark.createDataFrame(queries), spark.createDataFrame(rows), ["x", "y"], "who", "year", 4)
    want = []
    for q in queries.itertuples():
        others = rows[rows["who"] != q.who]
        distance = np.round(np.sqrt((q.x - others["x"]) ** 2 + (q.y - others["y"]) ** 2), 9)
        best = sorted(zip(distance, others["who"], others["year"]))[:4]
        want += [(q.who, i + 1, who, year, d) for i, (d, who, year) in enumerate(best)]
    assert sorted(map(tuple, found.select("name", "rank", "found_name", "found_order", "distance").collect())) == sorted(want)


def test_a_query_reaches_few_cells():
    points = np.random.default_rng(6).normal(size=(20_000, 4))
    cells = nearest.Cells(points[::4], 25)
    sizes = np.bincount(cells.of(points))
    who, cell = cells.within(points[:500], np.full(500, 0.2))
    assert sizes.max() < 400
    assert sizes[cell].sum() < 0.1 * 500 * len(points)
    near = np.sqrt(((points[:500, None] - points) ** 2).sum(axis=2)) <= 0.2
    searched = set(zip(who, cell))
    assert all((q, c) in searched for q, c in zip(np.nonzero(near)[0], cells.of(points)[np.nonzero(near)[1]]))
