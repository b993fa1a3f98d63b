"""Hard negatives for training embeddings, by Four-Russians scoring.

Scores are exact inner products of whole numbers.  For every eight dimensions a table holds the sums of all 256 subsets
of an anchor's components.  Candidates are stored as bit planes: one byte says which of eight components have a bit set.
The byte picks the sum from the table, and the sums of the planes, shifted by the weight of their bit, add up to the score.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.centroid_clusters import in_chunks
from dimforge.llm.common import written
from dimforge.session import run_folder
from dimforge.sources import storage

SCALE, POSITIVES, NEGATIVES = 256, 5, 5
#: A negative scores at least so many hundredths of the positive's score, and no more than the positive.
MIN_PERCENT = 80
#: Anchors that are taken to all candidates at once, candidates stored together, and the part of both that is scored at a time.
BLOCK_ANCHORS, CHUNK_CANDIDATES, TILE_ANCHORS, TILE_CANDIDATES = 16_384, 16_384, 512, 1_024
#: Scaled components beyond this size count as this size, so that scores fit a long.
LARGEST = 1 << 26
NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray, scale: int, dimensions: int) -> np.ndarray:
    """Vectors as rows of floor(scale * x); missing dimensions are 0."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(lists), dimensions), np.int64)
    numbers = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(lists)), lengths), place] = np.clip(numbers, -LARGEST, LARGEST)
    return out


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes by bit, group of eight dimensions and row; the last plane holds the signs."""
    bits = int(max(numbers.max(initial=0), -1 - numbers.min(initial=0))).bit_length() + 1
    groups = numbers.reshape(len(numbers), -1, 8)
    return np.stack([np.packbits((groups >> b & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0].T for b in range(bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums by group of eight dimensions, subset of the group and anchor, in the smallest type that holds all of them."""
    most = int(np.abs(anchors).sum(axis=1).max(initial=0))
    kind = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + groups[:, i:i + 1]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products by candidate and anchor."""
    shape = (planes.shape[2], sums.shape[2])
    found, plane = np.empty(shape, sums.dtype), np.empty(shape, sums.dtype)
    total = np.zeros(shape, np.int32 if int(sums.max(initial=0) - sums.min(initial=0)) * len(sums) << len(planes) < 1 << 31 else np.int64)
    for b in range(len(planes) - 1, -1, -1):
        plane[:] = 0
        for group, byte in zip(sums, planes[b]):
            plane += np.take(group, byte, axis=0, out=found, mode="clip")
        total += total
        total += -plane if b == len(planes) - 1 else plane
    return total


class Best:
    """The best ``keep`` candidates of each column, higher scores first, smaller ids among equals."""

    def __init__(self, columns: int, keep: int):
        self.score, self.id = np.full((columns, keep), NONE), np.full((columns, keep), NONE)

    def add(self, column: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        keep = self.score.shape[1]
        touched = np.unique(column)
        column = np.concatenate((column, np.repeat(touched, keep)))
        score, vec_id = np.concatenate((score, self.score[touched].ravel())), np.concatenate((vec_id, self.id[touched].ravel()))
        order = np.lexsort((vec_id, ~score, column))
        column, score, vec_id = column[order], score[order], vec_id[order]
        place = np.arange(len(column)) - np.searchsorted(column, column)
        first = place < keep
        self.score[column[first], place[first]], self.id[column[first], place[first]] = score[first], vec_id[first]

    def merge(self, other: Best, columns: np.ndarray) -> None:
        column, place = np.nonzero(other.score != NONE)
        if len(column):
            self.add(columns[column], other.score[column, place], other.id[column, place])


class Anchors:
    """A block of anchors, and for each of them some ranges of scores to search."""

    def __init__(self, rows: pa.Table, scale: int):
        widest = max(1, *rows["embedding"].combine_chunks().value_lengths().to_pylist())
        self.vec_id, self.label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.numbers = _matrix(rows["embedding"], scale, -(-widest // 8) * 8)
        self.low = np.full((len(self.vec_id), 1), NONE)
        self.high = np.full((len(self.vec_id), 1), np.iinfo(np.int64).max)

    def search(self, best: list[Best], columns: np.ndarray, vec_id: np.ndarray, label: np.ndarray, planes: np.ndarray, same_label: bool) -> None:
        """Add candidates, in order of vec_id, to the ``best`` of each range of the anchors ``columns``; all have their label or none."""
        for start in range(0, len(columns), TILE_ANCHORS):
            tile = columns[start:start + TILE_ANCHORS]
            sums = subset_sums(self.numbers[tile])
            here = [Best(len(tile), b.score.shape[1]) for b in best]
            # What equals the last of the best so far may still come first by its id.
            floors = [np.maximum(self.low[tile, i], b.score[tile, -1]) for i, b in enumerate(best)]
            floors = [np.where(f == NONE, f, f - 1) for f in floors]
            at, step = 0, 32
            while at < len(vec_id):
                found = scores(sums, planes[:, :, at:at + step])
                ends = np.iinfo(found.dtype)
                skip = vec_id[at:at + step, None] == self.vec_id[tile] if same_label else label[at:at + step, None] == self.label[tile]
                found[skip] = ends.min
                for i, now in enumerate(here):
                    over = np.clip(np.maximum(floors[i], now.score[:, -1]), ends.min, ends.max).astype(found.dtype)
                    row, column = np.nonzero((found > over) & (found <= np.clip(self.high[tile, i], ends.min, ends.max).astype(found.dtype)))
                    if len(row):
                        now.add(column, found[row, column].astype(np.int64), vec_id[at + row])
                # The first rows raise the bar, so that few of the others have to be compared one by one.
                at, step = at + step, min(2 * step, TILE_CANDIDATES)
            for b, now in zip(best, here):
                b.merge(now, tile)


def _packed(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Candidates as chunks of bit planes, in order of vec_id."""
    for table in in_chunks(batches, CHUNK_CANDIDATES):
        table = table.sort_by("vec_id")
        widest = max(1, *table["embedding"].combine_chunks().value_lengths().to_pylist())
        planes = bit_planes(_matrix(table["embedding"], scale, -(-widest // 8) * 8))
        yield pa.RecordBatch.from_arrays(
            [pa.array([table[c].to_pylist()], pa.list_(pa.int64())) for c in ("vec_id", "label")]
            + [pa.array([len(planes)], pa.int32()), pa.array([planes.tobytes()], pa.binary())], ["vec_ids", "labels", "bits", "planes"])


def _found(batches: Iterator[pa.RecordBatch], anchors: Anchors, keep: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best candidates of a task for each anchor and range: rows (anchor, place, vec_id, score)."""
    best = [Best(len(anchors.vec_id), keep) for _ in range(anchors.low.shape[1])]
    for batch in batches:
        for row in batch.to_pylist():
            vec_id, label = np.array(row["vec_ids"], np.int64), np.array(row["labels"], np.int64)
            planes = np.frombuffer(row["planes"], np.uint8).reshape(row["bits"], -1, len(vec_id))
            if not same_label:
                anchors.search(best, np.arange(len(anchors.vec_id)), vec_id, label, planes, same_label)
                continue
            for value in np.intersect1d(label, anchors.label):
                own = np.flatnonzero(label == value)
                anchors.search(best, np.flatnonzero(anchors.label == value), vec_id[own], label[own], planes[:, :, own], same_label)
    for place, b in enumerate(best):
        anchor, rank = np.nonzero(b.score != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(np.full(len(anchor), place)), pa.array(b.id[anchor, rank]), pa.array(b.score[anchor, rank])],
                                         ["anchor", "place", "vec_id", "score"])


def _first(chunks: DataFrame, anchors: Anchors, keep: int, same_label: bool) -> DataFrame:
    """The best candidates of all tasks, with their rank from 1."""
    found = chunks.mapInArrow(lambda batches: _found(batches, anchors, keep, same_label), "anchor long, place long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        min_percent: int = MIN_PERCENT, scale: int = SCALE) -> DataFrame:
    """Candidates that score almost as high as an anchor's positives, though they have another label.

    ``vectors`` has vec_id, embedding and a whole-numbered label.  A component x counts as floor(scale * x), a score is the inner
    product, higher scores come first and smaller ids among equals.  Anchors are the rows whose vec_id is divisible by ``every``.
    An anchor's positives are the first rows of its label with another vec_id.  The negatives of an anchor and a positive are
    the first rows of other labels that score between ``min_percent`` hundredths of the positive's score and that score.

    Rows with a null label or vector, or a component that is null or not finite, take no part.  Vectors may differ in length;
    missing dimensions are 0.  Rows that repeat a vec_id are candidates of their own.  Anchors go to all candidates in
    blocks of a fixed size, so that neither a task nor Spark's driver holds more than one block.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding") \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    chunks = written(rows.mapInArrow(lambda batches: _packed(batches, scale), "vec_ids array<long>, labels array<long>, bits int, planes binary"), "candidate_chunks")
    anchors = written(rows.where(F.col("vec_id") % every == 0).withColumn("at", F.monotonically_increasing_id()), "anchors")
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    folder = run_folder(vectors.sparkSession, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for i in range(blocks):
        taken = anchors.where(F.pmod(F.xxhash64("at"), F.lit(blocks)) == i).select("vec_id", "label", "embedding").toArrow()
        if not taken.num_rows:
            continue
        block = Anchors(taken, scale)
        known = _first(chunks, block, positives, same_label=True).toArrow()
        at = known["anchor"].to_numpy(), known["rank"].to_numpy() - 1
        positive, score = (np.full((taken.num_rows, positives), NONE) for _ in range(2))
        positive[at], score[at] = known["vec_id"].to_numpy(), known["score"].to_numpy()
        block.low, block.high = np.where(score == NONE, NONE, -(-min_percent * score // 100)), score
        found = _first(chunks, block, negatives, same_label=False)

        def named(batches: Iterator[pa.RecordBatch], block=block, positive=positive) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchor, place = batch["anchor"].to_numpy(), batch["place"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(block.vec_id[anchor]), pa.array(positive[anchor, place]), batch["rank"], batch["vec_id"],
                                                  pa.array(block.high[anchor, place]), batch["score"]],
                                                 ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

        found.mapInArrow(named, schema).write.parquet(posixpath.join(folder, f"block={i}"))
    return vectors.sparkSession.read.schema(schema).parquet(posixpath.join(folder, "block=*")) if storage.exists(vectors.sparkSession, folder) \
        else vectors.sparkSession.createDataFrame([], schema)
