"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors of its words, word pairs and the character n-grams inside its words, all
hashed into a fixed number of buckets.  A softmax layer over the average gives the score.  Vectors and layer are
trained together by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.tables import read_table

#: Labelled documents that the vectors are trained on, at most.
TRAINING_DOCS = 4_000
#: Hash buckets (a power of two), numbers in a vector, lengths of character n-grams.
BUCKET_BITS, DIMENSIONS, GRAM_CHARS = 17, 8, (2, 3, 4)
STEPS, BATCH_DOCS, LEARNING_RATE = 1_000, 16, 2.0
#: Characters that are hashed at once; longer texts are read in pieces, longer words are cut.
PIECE_CHARS = 1 << 20
KEEP_SCORE = 0.7

_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(64 - BUCKET_BITS)
_SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint32)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of the ids, by checksum; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * _MIX >> _SHIFT).astype(np.int32)


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded length that end at white space where there is any."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = max(text.rfind(c, at, at + PIECE_CHARS) for c in " \n\t\r\v\f")
        cut = cut + 1 if cut > at else at + PIECE_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:]


def text_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all features of a text, repeats kept, in a few arrays for each piece of it."""
    before = np.zeros(1, np.uint64)
    for piece in _pieces(text or ""):
        codes = np.frombuffer((" " + piece + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        gap = (codes <= 32) & np.isin(codes, _SPACES)
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        letters = np.where(gap, np.uint32(32), codes).astype(np.uint64)
        # Words: a polynomial in the place within the word, so that equal words get equal hashes.
        place = np.arange(len(codes)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(codes)]))))
        powers = np.cumprod(np.full(int(place.max()) + 1, _FACTOR))
        words = np.add.reduceat(np.where(gap, np.uint64(0), letters * powers[place]), starts)
        former = np.concatenate((before, words[:-1]))
        before = words[-1:]
        yield _buckets(words)
        # Pairs: a word said twice in a row is the same feature whichever word it is.
        yield _buckets(np.where(words == former, np.uint64(1), former * _FACTOR + words))
        grams, inside = letters, ~gap
        for chars in range(2, max(GRAM_CHARS) + 1):
            grams = grams[:-1] * _FACTOR + letters[chars - 1:]
            if chars in GRAM_CHARS:
                # White space may stand at the ends of an n-gram, where it marks the edge of a word, but not within.
                whole = np.ones(len(grams), bool) if chars == 2 else np.logical_and.reduce([inside[i:i + len(grams)] for i in range(1, chars - 1)])
                yield _buckets(grams[whole])


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of its features that each holds."""
    found, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
    for buckets in text_buckets(text):
        new, n = np.unique(buckets, return_counts=True)
        found, at = np.unique(np.concatenate((found, new)), return_inverse=True)
        counts = np.bincount(at, np.concatenate((counts, n)), len(found)).astype(np.int64)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Train vectors and softmax layer; returns what each bucket adds to the log-odds of label 1, the constant last.

    The average of the vectors enters a linear layer, so each bucket's vector may be multiplied by that layer beforehand.
    """
    draw = np.random.default_rng(1)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer, constant = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    order = np.concatenate([draw.permutation(len(labels)) for _ in range(-(-STEPS * BATCH_DOCS // len(labels)))])
    for step in range(STEPS):
        rate = LEARNING_RATE * (1 - step / STEPS)
        docs = order[step * BATCH_DOCS:(step + 1) * BATCH_DOCS]
        averages = np.stack([features[d][1] @ vectors[features[d][0]] for d in docs])
        scores = averages @ layer + constant
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = chances / chances.sum(axis=1, keepdims=True)
        error[np.arange(len(docs)), labels[docs]] -= 1
        back = error @ layer.T
        layer -= rate / len(docs) * averages.T @ error
        constant -= rate / len(docs) * error.sum(axis=0)
        for d, change in zip(docs, back):
            buckets, shares = features[d]
            # Shares are small in long texts; their root keeps the vectors of rare features moving.
            vectors[buckets] -= rate * np.sqrt(shares)[:, None] * change
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), constant[1] - constant[0]).astype(np.float64)


def score(weights: np.ndarray, text: str | None) -> float:
    """Chance of label 1; a text without words gets that of the constant alone."""
    total, n = 0.0, 0
    for buckets in text_buckets(text):
        total += float(weights[buckets].sum())
        n += len(buckets)
    return float(1 / (1 + np.exp(-np.clip(total / max(1, n) + weights[-1], -30, 30))))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Weights from labelled documents that are not held out: ``max_docs`` of them, drawn by a hash.

    Features are taken where the documents lie.  One task gets those of the sample and sends the weights back.
    Without any labelled document all weights are 0, so every score is one half.
    """
    drawn = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg((F.max("quality") > 0).cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "buckets": [b.tobytes() for b, _ in found],
                                "shares": [s.tobytes() for _, s in found]})

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"doc_id": [], "quality": [], "buckets": [], "shares": []})])
        if len(rows):
            rows = rows.sort_values(["doc_id", "buckets", "shares"])
            found = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
            yield pd.DataFrame({"weights": [fit(found, rows["quality"].to_numpy(np.int64)).tobytes()]})

    features = sample.mapInPandas(measured, "doc_id long, quality int, buckets binary, shares binary")
    model = features.repartition(1).mapInPandas(trained, "weights binary").collect()
    return np.frombuffer(model[0]["weights"]) if model else np.zeros((1 << BUCKET_BITS) + 1)


def score_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``quality_score`` added: the chance, 0 to 1, that a document is labelled good.

    Only the text is judged.  Null and empty texts get the score of a text without words.  Repeated rows are
    scored alike; an input column named quality_score is replaced.
    """
    docs = docs.drop("quality_score")
    weights = train(docs, labels, max_docs)
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(weights, t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(scored, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of each document; ``held_out`` marks those that training never saw."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
