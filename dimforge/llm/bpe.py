"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever it stands.

Texts go through two exchanges.  First, groups of documents send their distinct words to the tasks that own
them, and each task encodes its words once.  Then the ids go back to the group, which puts them in the
words' places.  Lists of words, places and ids travel packed and compressed, so both exchanges
stay well below the size of the texts.  No step gathers more than one group of documents or one share of the vocabulary.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dimforge.llm.word_pieces import Numbering, pieces, rank_encoding
from dimforge.sources.tables import read_table

#: Characters of text whose words are sent together.  Larger groups send fewer words and need more memory.
GROUP_CHARS = 24_000_000

PACKED = "route long, group_id long, share int, packed binary"
ENCODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"
#: The share of a group's word places, which come after all its words.
PLACES = 1 << 30


def _pack(*arrays: bytes) -> bytes:
    sizes = np.array([len(a) for a in arrays], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=6).compress(sizes + b"".join(arrays))


def _unpack(packed: bytes, n: int) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    ends = np.cumsum(np.concatenate(([8 * n], np.frombuffer(data, "<i8", n)))).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as 4 runs of their first, second, third and last bytes, which compress better."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _grouped(batches: Iterator[pa.RecordBatch], id_type: pa.DataType, shares: int) -> Iterator[pa.RecordBatch]:
    """Per group of documents: its distinct words by share, and the words' places in the documents.

    Words are numbered as they appear, so frequent words have small numbers, which compress well.
    """
    task, made = TaskContext.get().partitionId(), 0
    ids: list = []
    words, heads, lines, chars = Numbering(), Numbering(), [], 0

    def packed():
        vocabulary = [(" " + w).encode() for w in words] + [w.encode() for w in heads]
        share = np.array([crc32(w) % shares for w in vocabulary], np.int64)
        order = np.argsort(share, kind="stable")
        for line in lines:
            line[0] += len(words)
        group = (task << 32) + made
        cuts = np.flatnonzero(np.diff(share[order], prepend=-1))
        rows = [(int(share[part[0]]), group, int(share[part[0]]), _pack(b"\xff".join(vocabulary[i] for i in part)))
                for part in np.split(order, cuts[1:]) if len(part)]
        ids_file = pa.BufferOutputStream()
        with pa.ipc.new_stream(ids_file, pa.schema([("doc_id", id_type)])) as out:
            out.write_batch(pa.record_batch([pa.array(ids, id_type)], names=["doc_id"]))
        rows.append((group, group, PLACES, _pack(ids_file.getvalue().to_pybytes(), np.array([len(x) for x in lines], "<i8").tobytes(),
                                                 _planes(np.concatenate(lines)), _planes(share))))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                          ["route", "group_id", "share", "packed"])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            found = pieces(text)
            head, found[0] = heads[found[0]], ""
            line = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
            line[0] = head
            lines.append(line)
            ids.append(doc_id)
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield packed()
                made += 1
                ids, words, heads, lines, chars = [], Numbering(), Numbering(), [], 0
    if ids:
        yield packed()


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    """Words replaced by their numbers of ids and their ids; each distinct word of the task is encoded once."""
    encode, known = rank_encoding(rank_file).encode_ordinary, {}
    for batch in batches:
        out = []
        for share, packed in zip(batch.column("share").to_pylist(), batch.column("packed")):
            packed = packed.as_py()
            if share != PLACES:
                ids = []
                for word in _unpack(packed, 1)[0].split(b"\xff"):
                    got = known.get(word)
                    if got is None:
                        got = known[word] = np.array(encode(word.decode()), "<u4").tobytes()
                    ids.append(got)
                packed = _pack(_planes(np.array([len(x) // 4 for x in ids])), _planes(np.frombuffer(b"".join(ids), "<u4")))
            out.append(packed)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.binary())], batch.schema.names)


def _reassembled(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    """Each document's ids, as count and digest, and the digest of the bytes that they decode to."""
    encoding = rank_encoding(rank_file)
    token_bytes = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    rows = ((g, s, p.as_py()) for b in batches for g, s, p in zip(b.column("group_id").to_pylist(), b.column("share").to_pylist(), b.column("packed")))
    for _, group in groupby(rows, key=lambda row: row[0]):
        counts, texts, decoded = [], [], []
        for _, share, packed in group:
            if share != PLACES:
                lengths, ids = map(_from_planes, _unpack(packed, 2))
                ids, at = ids.tolist(), 0
                counts.append(lengths)
                for n in lengths.tolist():
                    own = ids[at:at + n]
                    at += n
                    texts.append(",".join(map(str, own)).encode())
                    decoded.append(b"".join([token_bytes[i] for i in own]))
                continue
            id_file, lengths, numbers, shares = _unpack(packed, 4)
            order = np.argsort(_from_planes(shares), kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            per_word, places, at, out = np.concatenate(counts).astype(np.int64), place[_from_planes(numbers)], 0, []
            for n in np.frombuffer(lengths, "<i8").tolist():
                line = places[at:at + n]
                at += n
                words = line.tolist()
                ids_text = b",".join([t for t in map(texts.__getitem__, words) if t])
                out.append((int(per_word[line].sum()), hashlib.sha256(ids_text).hexdigest(),
                            hashlib.sha256(b"".join(map(decoded.__getitem__, words))).hexdigest()))
            doc_ids = pa.ipc.open_stream(id_file).read_all().column(0).combine_chunks()
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``rank_file`` is a byte-level BPE vocabulary as base64 tokens with their ranks.  ``ids_sha256`` digests the decimal ids joined by
    commas, ``decoded_sha256`` the bytes that the ids decode to.  Null and empty texts have no ids.  Repeated rows
    are encoded alike; doc_id may be null; other columns play no part.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    id_type = _arrow_type(docs)
    sent = docs.mapInArrow(lambda batches: _grouped(batches, id_type, shares), PACKED)
    encoded = sent.repartition(shares, "route").mapInArrow(lambda batches: _encoded(batches, content.value), PACKED)
    back = encoded.repartition(shares, "group_id").sortWithinPartitions("group_id", "share")
    return back.mapInArrow(lambda batches: _reassembled(batches, content.value), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ENCODED}")


def _arrow_type(docs: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema["doc_id"].dataType)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document with a vocabulary for many languages, and what they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken")) \
        .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
