"""Removal of repeated passages: word windows that also stand elsewhere, found by recompression.

Recompression replaces runs of equal symbols, then pairs of neighbours, by new symbols, round after round.  A new
symbol is named by a hash of what it stands for, and a symbol's side in a pair depends on its name and
the round.  So equal word sequences get equal symbols on every executor, except at their ends, where neighbours
differ.  Each symbol therefore records the words that its making looked at; a window that holds these words holds
the symbol wherever it stands.

1. Every window is tied to the smallest-named symbol of its interior.  Windows in a row mostly share it, so a document
   sends one row for each such anchor.  An anchor seen once clears all its windows.
2. Windows of anchors seen more often send 96-bit prints to the task that owns the anchor, which finds the equal ones.
3. Words covered by repeated windows are taken out.

Equal documents are merged before step 2.  Rows that a task already knows to repeat are sent once, so a passage in
a third of all documents costs a row for each batch, not for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import written
from dimforge.sources.tables import read_table

WINDOW_WORDS = 35
#: Pair rounds of recompression.
ROUNDS = 5
#: An anchor's making looked at so many words at most.
ANCHOR_REACH = 18
#: Bytes of text that are worked on at once.
CHUNK_BYTES = 2_000_000

KEY = "doc_id long, text_key long"
_U = np.uint64
_NONE = _U(2**64 - 1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _WORD_BASES = 0x9E3779B97F4A7C15, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([_U(1)], np.full(n, _U(base)))), dtype=np.uint64)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of values[start:end], from one running sum."""
    sums = np.concatenate(([_U(0)], np.cumsum(values * _powers(base, len(values))[:-1], dtype=np.uint64)))
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(values))[starts]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with a 0 before, between and after texts, and the positions where texts start."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edge = np.diff(np.concatenate(([True], _SPACE[data])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    hashes = np.zeros(len(starts) + len(texts) + 1, np.uint64)
    hashes[np.arange(len(starts)) + text + 1] = mix(_range_hashes(_BYTE_VALUES[data], starts, ends, _BASE)) | _U(1)
    counts = np.bincount(text, minlength=len(texts)) + 1
    return hashes, np.cumsum(counts) - counts + 1


def recompress(hashes: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after ``rounds`` rounds, and the first and last position + 1 that each depends on.

    Position 0-hashes part texts and never join a symbol.
    """
    n = len(hashes)
    new = np.ones(n, bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (hashes[1:] == 0)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, n))
    name = np.where(length > 1, mix(hashes[first] + _U(2) * length.astype(np.uint64)), hashes[first])
    low, high = np.maximum(first - 1, 0), np.minimum(first + length + 1, n)
    parts = hashes[first] == 0
    for r in range(rounds):
        left = (mix(name + _U(2 * r + 1)) >> _U(40)) & _U(1) == 0
        joined = np.append(left[:-1] & ~left[1:] & ~parts[:-1] & ~parts[1:], False)
        second = np.concatenate(([False], joined[:-1]))
        # A symbol looks at the neighbour on its open side, whether they join or not.
        other = np.clip(np.arange(len(name)) + np.where(left, 1, -1), 0, len(name) - 1)
        low, high = np.minimum(low, low[other]), np.maximum(high, high[other])
        at = np.flatnonzero(joined)
        name = name.copy()
        name[at] = mix(name[at] * _U(3) + mix(name[at + 1] + _U(5)))
        name, low, high, parts = name[~second], low[~second], high[~second], parts[~second]
    return name[~parts], low[~parts], high[~parts]


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each position, the anchor of the window that starts there, where the anchor stands, and whether the window is whole.

    A window without a symbol in its interior is its own anchor.
    """
    n = len(hashes)
    ends = np.flatnonzero(hashes == 0)
    whole = np.arange(n) + window <= ends[np.searchsorted(ends, np.arange(n))]
    name, low, high = recompress(hashes)
    reach = min(ANCHOR_REACH, window)
    near = high - low <= reach
    best = np.full(n + window, _NONE)
    np.minimum.at(best, low[near], name[near])
    place = np.arange(n + window)
    span, width = window - reach + 1, 1
    while width < span:
        step = min(width, span - width)
        later = best[step:] < best[:-step]
        best[:-step] = np.where(later, best[step:], best[:-step])
        place[:-step] = np.where(later, place[step:], place[:-step])
        width += step
    best, place = best[:n], place[:n]
    alone = np.flatnonzero(whole & (best == _NONE))
    best[alone] = _range_hashes(hashes, alone, alone + window, _WORD_BASES[0])
    place[alone] = alone
    return best, place, whole


def anchor_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor in the same place: anchor, first position and position after the last."""
    anchor, place, whole = window_anchors(hashes, window)
    change = np.ones(len(anchor), bool)
    change[1:] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(anchor))
    return anchor[first][whole[first]], first[whole[first]], last[whole[first]]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        sizes = np.array([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column("text")]


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), batch.column("text_key").to_numpy(zero_copy_only=False)


def _record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words of each text and the digest of its words joined by single spaces."""
    for batch in batches:
        words = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array([len(w) for w in words], pa.int64()),
             pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])], ["doc_id", "text_key", "n_words", "words_sha256"])


def send_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A row for each run of windows: its anchor as route, document and number within the document.

    ``state`` 0: to be judged; 1: known to repeat; 2: speaks for the known ones and needs no answer.
    """
    for part, texts in _chunks(batches):
        hashes, begins = word_hashes(texts)
        anchor, first, _ = anchor_runs(hashes, window)
        if not len(anchor):
            continue
        text = np.searchsorted(begins, first, side="right") - 1
        slot = np.arange(len(first)) - np.searchsorted(text, text)
        _, at, group, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        known = count[group] > 1
        speaker = at[count > 1]
        doc_id, text_key = _keys(part)
        route = np.where(known, mix(np.arange(len(anchor), dtype=np.uint64)), anchor)
        pick = np.concatenate((np.arange(len(anchor)), speaker))
        state = np.concatenate((known.astype(np.int32), np.full(len(speaker), 2, np.int32)))
        yield _record(route=np.concatenate((route, anchor[speaker])).view(np.int64), doc_id=doc_id[text[pick]], text_key=text_key[text[pick]],
                      slot=slot[pick].astype(np.int32), state=state)


def judge_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs whose anchor stands more than once among all rows of its route."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    route, state = table["route"].to_numpy(), table["state"].to_numpy()
    _, group = np.unique(route, return_inverse=True)
    weight = np.bincount(group, np.where(state == 1, 0, state + 1))
    repeated = (state == 1) | ((state == 0) & (weight[group] > 1))
    yield from table.select(["doc_id", "text_key", "slot"]).filter(pa.array(repeated)).to_batches()


def send_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For each run in question the prints of its windows, with its anchor as route; ``state`` as for anchors."""
    for part, texts in _chunks(batches):
        hashes, begins = word_hashes(texts)
        anchor, first, last = anchor_runs(hashes, window)
        text = np.searchsorted(begins, first, side="right") - 1
        start = np.searchsorted(text, np.arange(len(texts)))
        chosen = np.concatenate([start[i] + np.sort(np.array(s, np.int64)) for i, s in enumerate(part.column("slots").to_pylist())])
        starts = np.arange(len(hashes) - window + 1) if len(hashes) >= window else np.zeros(0, np.int64)
        prints = np.stack([_range_hashes(mix(hashes + _U(k)), starts, starts + window, base) for k, base in enumerate(_WORD_BASES)], axis=1)
        prints = np.ascontiguousarray(prints).view(np.uint32)[:, [0, 1, 3]]
        rows, seen = [], {}
        doc_id, text_key = _keys(part)
        for i in chosen.tolist():
            packed = prints[first[i]:last[i]].tobytes()
            row = [int(anchor[i].view(np.int64)), int(doc_id[text[i]]), int(text_key[text[i]]), int(first[i] - begins[text[i]]), packed, 0]
            if packed in seen:
                for twin in (seen[packed], row):
                    if twin[5] == 0:
                        if twin is not row:
                            rows.append([*twin[:5], 2])
                        twin[0], twin[5] = hash((twin[1], twin[3])), 1
            else:
                seen[packed] = row
            rows.append(row)
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.int32(), pa.binary(), pa.int32()))],
                                             ["route", "doc_id", "text_key", "first", "prints", "state"])


def judge_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For each document the word ranges that repeated windows cover, as start, end, start, end, ..."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    state = table["state"].to_numpy()
    packed = table["prints"].to_pylist()
    lengths = np.array([len(p) // 12 for p in packed])
    prints = np.frombuffer(b"".join(packed), np.uint32).reshape(-1, 3)
    order = np.lexsort(prints.T)
    ranked = prints[order]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate(([False], (ranked[1:] != ranked[:-1]).any(axis=1))))
    each = np.repeat(state, lengths)
    repeated = (each == 1) | ((each == 0) & (np.bincount(group, np.where(each == 1, 0, each + 1))[group] > 1))
    row = np.repeat(np.arange(len(lengths)), lengths)[repeated]
    at = (np.arange(len(each)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[repeated] + table["first"].to_numpy()[row]
    if not len(row):
        return
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(row)) - 1
    ranges = np.stack((at[begin], at[end] + window), axis=1).astype(np.int32)
    yield _record(doc_id=table["doc_id"].to_numpy()[row[begin]], text_key=table["text_key"].to_numpy()[row[begin]], start=ranges[:, 0], end=ranges[:, 1])


def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their ranges: words removed, and the words kept, joined by single spaces."""
    for batch in batches:
        removed, kept = [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            words = text.as_buffer().to_pybytes().split()
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, [r["start"] for r in ranges], 1)
            np.add.at(steps, [r["end"] for r in ranges], -1)
            stays = np.cumsum(steps)[:-1] == 0
            kept.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s]).decode())
            removed.append(len(words) - int(stays.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         ["doc_id", "text_key", "n_removed", "kept_text"])


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """What repeated passages take from ``docs`` (doc_id, text, ...).

    The first result has a row per row of ``docs``: doc_id, text_key, n_words, words_sha256 and n_removed.  The second has a
    row (doc_id, text_key, kept_text) per document that lost some words and kept others, or was compared and lost none.
    A word goes if ``window`` consecutive words round it also start anywhere else, in the same document or another.  Rows with equal
    words repeat each other, also if they share a doc_id.  Null and short texts lose nothing.  Null ids stay null.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), "text")
    rows = written(keyed.mapInArrow(summarise, f"{KEY}, n_words long, words_sha256 string"), "passage_rows")
    groups = rows.where(F.col("n_words") >= window).groupBy("words_sha256").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_key")).alias("first"))

    sent = keyed.mapInArrow(lambda b: send_anchors(b, window), f"route long, {KEY}, slot int, state int")
    runs = sent.repartition(parts, "route").mapInArrow(judge_anchors, f"{KEY}, slot int").groupBy("doc_id", "text_key").agg(F.collect_list("slot").alias("slots"))
    speakers = groups.select("first.*").join(runs, ["doc_id", "text_key"])
    filled = keyed.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    compared = written(filled.join(speakers, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]), "passage_texts")

    prints = compared.mapInArrow(lambda b: send_windows(b, window), f"route long, {KEY}, first int, prints binary, state int")
    covered = prints.repartition(parts, "route").mapInArrow(lambda b: judge_windows(b, window), f"{KEY}, start int, end int") \
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    changed = written(compared.drop("slots").join(covered, ["doc_id", "text_key"]).mapInArrow(take_out, f"{KEY}, n_removed long, kept_text string"), "passages_kept")

    copied = groups.where("copies > 1").select("words_sha256", F.lit(True).alias("_copied"))
    lost = changed.select(F.col("doc_id").alias("_id"), "text_key", "n_removed")
    known = rows.join(copied, "words_sha256", "left").withColumn("_id", F.coalesce("doc_id", F.lit(0))).join(lost, ["_id", "text_key"], "left")
    removed = F.when(F.col("_copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    return known.select("doc_id", "text_key", "n_words", "words_sha256", removed.alias("n_removed")), changed


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document how many words repeated passages take from it, and the digest of what stays."""
    rows, changed = remove_repeated(read_table(spark, data_dir, "documents"))
    kept = changed.select(F.col("doc_id").alias("_id"), "text_key", F.sha2("kept_text", 256).alias("_sha"))
    joined = rows.withColumn("_id", F.coalesce("doc_id", F.lit(0))).join(kept, ["_id", "text_key"], "left")
    digest = F.when(F.col("n_removed") == 0, F.col("words_sha256")).when(F.col("n_removed") == F.col("n_words"), F.sha2(F.lit(""), 256)).otherwise(F.col("_sha"))
    return joined.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
