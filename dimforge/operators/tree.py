"""Greedy information-gain decision tree over binary features.

Growing runs one aggregate per depth, keyed by node path: the per-node contingency
table gives every candidate gain, and only the chosen split of each node (at most
``2 ** depth`` rows) reaches the driver.  The model is a small table of nodes
``(path, depth, feature, n, n_positive, prediction)``; value 1 goes to ``path + 'L'``
and 0 to ``path + 'R'``, and rows with any other value stop at the node.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.information import contingency, information_gain

MODEL_COLUMNS = ["path", "depth", "feature", "n", "n_positive", "prediction"]


def _deepest(nodes: Sequence[str], splits: dict[str, str], within: Column | None = None, name: Callable[[str], object] = lambda node: node) -> Column:
    """The deepest of ``nodes`` that a row reaches under the node splits; NULL if it reaches none or isn't ``within`` the tree."""
    out = F.when(F.lit(False), F.lit(name("")))
    for node in sorted(nodes, key=len, reverse=True):
        reached = F.lit(True) if within is None else within
        for i, step in enumerate(node):
            reached = reached & (F.col(splits[node[:i]]) == (1 if step == "L" else 0))
        out = out.when(reached, F.lit(name(node)))
    return out


def grow_trees(df: DataFrame, features: Sequence[str], label: str, max_depth: int, tree: str, trees: Sequence[int]) -> DataFrame:
    """Grow one tree for each of ``trees`` from the rows whose column ``tree`` names it, all of them by one aggregate per depth.

    Returns the node tables together, with the tree's number first.
    """
    spark = df.sparkSession
    rows = df.select(tree, *features, label)
    nodes: list[dict] = []
    chosen: dict[int, dict[str, str]] = {t: {} for t in trees}
    used: dict[tuple[int, str], list[str]] = {(t, ""): [] for t in trees}
    frontier = [(t, "") for t in trees]
    for depth in range(max_depth + 1):
        if not frontier:
            break
        # A row's node follows from its features, so each depth is one more scan and nothing is rewritten.
        place = F.coalesce(*[_deepest([p for u, p in frontier if u == t], chosen[t], F.col(tree) == t) for t in trees])
        at_depth = rows.withColumn("_path", place).where(F.col("_path").isNotNull())
        stats = {(r[tree], r["_path"]): r for r in at_depth.groupBy(tree, "_path").agg(
            F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos")).collect()}
        can_split = [p for p in frontier if p in stats and depth < max_depth
                     and 0 < stats[p]["pos"] < stats[p]["n"]]
        splits: dict[tuple[int, str], str] = {}
        if can_split:
            impure = F.concat_ws(":", F.col(tree).cast("string"), "_path").isin([f"{t}:{p}" for t, p in can_split])
            table = contingency(at_depth.where(impure), features, label, by=[tree, "_path"])
            gains = information_gain(table, label, by=[tree, "_path"]).select(
                tree, "_path", "feature", F.round("gain", 12).alias("g")).collect()
            best: dict[tuple[int, str], tuple[float, str]] = {}
            for r in gains:
                node = r[tree], r["_path"]
                if r["feature"] in used[node] or r["g"] is None or r["g"] <= 0:
                    continue
                cand = (-r["g"], r["feature"])
                if node not in best or cand < best[node]:
                    best[node] = cand
            splits = {p: f for p, (_, f) in best.items()}
        for t, p in frontier:
            if (t, p) not in stats:
                continue
            n, pos = int(stats[t, p]["n"]), int(stats[t, p]["pos"])
            nodes.append({tree: t, "path": p, "depth": depth, "feature": splits.get((t, p)), "n": n, "n_positive": pos,
                          "prediction": 1 if 2 * pos >= n else 0})
        frontier = []
        for (t, p), f in splits.items():
            chosen[t][p] = f
            for step in ("L", "R"):
                used[t, p + step] = used[t, p] + [f]
                frontier.append((t, p + step))
    return spark.createDataFrame(nodes, f"{tree} int, path string, depth int, feature string, n long, n_positive long, "
                                        "prediction int").select(tree, *MODEL_COLUMNS)


def grow_tree(df: DataFrame, features: Sequence[str], label: str, max_depth: int) -> DataFrame:
    """Grow the tree and return its node table (one row per node reached by some row)."""
    return grow_trees(df.withColumn("_tree", F.lit(0)), features, label, max_depth, "_tree", [0]).select(*MODEL_COLUMNS)


def predict_trees(df: DataFrame, model: DataFrame, tree: str, pred_col: str = "predicted") -> DataFrame:
    """The prediction of the tree that each row's column ``tree`` names, at the deepest node the row reaches; NULL without such a tree."""
    nodes = model.collect()
    predicted = []
    for t in sorted({r[tree] for r in nodes}):
        own = {r["path"]: r for r in nodes if r[tree] == t}
        splits = {p: r["feature"] for p, r in own.items() if r["feature"] is not None}
        predicted.append(_deepest(list(own), splits, F.col(tree) == t, lambda node, own=own: own[node]["prediction"]))
    return df.withColumn(pred_col, F.coalesce(*predicted) if predicted else F.lit(None).cast("int"))


def predict(df: DataFrame, model: DataFrame, path_col: str = "leaf_path",
            pred_col: str = "predicted") -> DataFrame:
    """Route each row to the deepest node it reaches and attach that node's prediction.

    The model is bounded by ``2 ** (max_depth + 1)`` nodes, so it is collected once
    and broadcast.
    """
    nodes = model.collect()
    splits = {r["path"]: r["feature"] for r in nodes if r["feature"] is not None}
    routed = df.withColumn(path_col, _deepest([r["path"] for r in nodes], splits))
    preds = F.broadcast(model.select(F.col("path").alias(path_col), F.col("prediction").alias(pred_col)))
    return routed.join(preds, path_col, "left")


def accuracy(predicted: DataFrame, label: str, pred_col: str = "predicted") -> float:
    r = predicted.agg(F.avg((F.col(label) == F.col(pred_col)).cast("double")).alias("a")).collect()[0]
    return float(r["a"]) if r["a"] is not None else 0.0
