"""Token ids on disk: every document compressed alone with a shared dictionary, so that single documents read fast.

A table of shards holds the documents in ascending order of doc_id.  A shard is one binary value:

    magic "IDZ1" | bytes per id, 1 byte | dictionary hash, 32 bytes | documents, 8 bytes
    | offset of each frame and the end, 8 bytes each | ids of each document, 8 bytes each | frames

A frame is the zstandard form of one document's ids as little-endian unsigned integers.  Beside it stand the
first and last doc_id, for pruned look-ups, the doc_ids, and the number of ids.  The dictionary is a table of one row.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.word_pieces import json_tokenizer, pieces, token_lengths
from dimforge.session import run_folder
from dimforge.sources.tables import read_table

MAGIC = b"IDZ1"
END_ID = 2
#: Documents that the compression dictionary is trained on, at most, and its size.
SAMPLE_DOCS = 1000
DICTIONARY_BYTES = 65_536
#: Bytes of compressed ids after which a shard is closed.
SHARD_BYTES = 4_000_000
#: Characters of text whose distinct words are encoded together, and words that go to the tokenizer in one call.
GROUP_CHARS, JOINED_WORDS = 8_000_000, 20_000
#: Encoded words that a worker remembers from task to task, at most, and how long they may be.
KNOWN_WORDS, KNOWN_CHARS = 1_000_000, 32


@lru_cache(maxsize=2)
def _known_words(tokenizer_file: bytes) -> dict[str, bytes]:
    """What a worker remembers of one vocabulary: words and their ids with a space before them."""
    return {}


def encode_words(words: list[bytes], tokenizer_file: bytes) -> list[bytes]:
    """The ids of each word, as little-endian unsigned 32-bit integers.

    Words with a space before them encode alike alone and in a row, so many go to the tokenizer as one text.  The
    number of bytes that each token stands for tells where a word ends.
    """
    tokenizer, token_bytes = json_tokenizer(tokenizer_file), token_lengths(tokenizer_file)
    out: dict[bytes, bytes] = {}
    alone = [w for w in words if not w.startswith(b" ")]
    for word, encoded in zip(alone, tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False) if alone else ()):
        out[word] = np.array(encoded.ids, "<u4").tobytes()
    spaced = [w for w in words if w.startswith(b" ")]
    for at in range(0, len(spaced), JOINED_WORDS):
        part = spaced[at:at + JOINED_WORDS]
        ids = np.array(tokenizer.encode_batch_fast([b"".join(part).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum([len(w) for w in part])) + 1
        data, last = ids.tobytes(), 0
        for word, end in zip(part, (4 * ends).tolist()):
            out[word] = data[last:end]
            last = end
    return [out[w] for w in words]


def encode_texts(texts: list[str | None], tokenizer_file: bytes, end_id: int) -> list[np.ndarray]:
    """Token ids of each text and the end id.  Words repeat, so each is encoded when first met and then looked up."""
    known, cut = _known_words(tokenizer_file), [pieces(text or "") for text in texts]
    heads = encode_words([found[0].encode() for found in cut], tokenizer_file)
    new = list(set().union(*cut) - known.keys())
    known.update(zip(new, encode_words([b" " + word.encode() for word in new], tokenizer_file)))
    end = np.array([end_id], "<u4").tobytes()
    out = [np.frombuffer(b"".join([head, *map(known.__getitem__, islice(found, 1, None)), end]), "<u4") for head, found in zip(heads, cut)]
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in new:
        if len(word) > KNOWN_CHARS:
            known.pop(word, None)
    return out


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """doc_ids and texts of a task in groups of about ``GROUP_CHARS`` characters."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars >= GROUP_CHARS:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _shard(frames: list[bytes], lengths: list[int], dictionary: bytes, width: int) -> bytes:
    """The binary form of a shard."""
    start = 45 + 8 * (2 * len(frames) + 1)
    offsets = start + np.cumsum([0] + [len(f) for f in frames])
    return b"".join([MAGIC, bytes([width]), hashlib.sha256(dictionary).digest(), np.array([len(frames)], "<u8").tobytes(),
                     offsets.astype("<u8").tobytes(), np.array(lengths, "<u8").tobytes(), *frames])


def read_shard(shard: bytes, dictionary: bytes, only: int | None = None) -> Iterator[np.ndarray]:
    """The ids of a shard's documents, or of the one at position ``only``, for which no other frame is opened."""
    if shard[:4] != MAGIC or shard[5:37] != hashlib.sha256(dictionary).digest():
        raise ValueError("not a shard of this format and dictionary")
    count = int(np.frombuffer(shard, "<u8", 1, 37)[0])
    offsets = np.frombuffer(shard, "<u8", count + 1, 45).tolist()
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for i in range(count) if only is None else [only]:
        yield np.frombuffer(reader.decompress(shard[offsets[i]:offsets[i + 1]]), f"<u{shard[4]}").astype("<u4")


def train_dictionary(docs: DataFrame, tokenizer_file, end_id: int, width: int) -> bytes:
    """A zstandard dictionary from the id arrays of up to ``SAMPLE_DOCS`` documents, drawn by a hash; empty if they are too few."""
    drawn = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_texts(batch.column("text").to_pylist(), tokenizer_file.value, end_id)
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(f"<u{width}").tobytes() for x in ids], pa.binary())], ["ids"])

    sample = docs.join(F.broadcast(drawn), "doc_id", "left_semi").select("text").mapInArrow(arrays, "ids binary")
    samples = sorted(bytes(row["ids"]) for row in sample.collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to learn from
        return b""


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text, ...) and write ``dictionary`` and ``shards`` under ``folder``.

    Null texts have only the end id; a null doc_id comes first; repeated rows are kept.  An empty input gives no shard.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    width = 2 if max(json_tokenizer(content.value).get_vocab_size(), end_id + 1) <= 65_536 else 4
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, content, end_id, width)
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(posixpath.join(folder, "dictionary"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, compressor = TaskContext.get().partitionId(), 0, _compressor(dictionary)
        ids, frames, lengths, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            columns = [pa.array([(task << 32) + made], pa.int64()), pa.array([ids[0]], pa.int64()), pa.array([ids[-1]], pa.int64()),
                       pa.array([sum(lengths)], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                       pa.array([_shard(frames, lengths, dictionary, width)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["shard_id", "first_id", "last_id", "n_ids", "doc_ids", "shard"])

        for doc_ids, texts in _text_groups(batches):
            for doc_id, tokens in zip(doc_ids, encode_texts(texts, content.value, end_id)):
                ids.append(doc_id)
                frames.append(compressor.compress(tokens.astype(f"<u{width}").tobytes()))
                lengths.append(len(tokens))
                size += len(frames[-1])
                if size >= SHARD_BYTES:
                    yield row()
                    made, ids, frames, lengths, size = made + 1, [], [], [], 0
        if ids:
            yield row()

    ordered = docs.withColumn("doc_id", F.col("doc_id").cast("long")) \
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, "shard_id long, first_id long, last_id long, n_ids long, doc_ids array<long>, shard binary") \
        .write.parquet(posixpath.join(folder, "shards"))


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, bytes]:
    dictionary = bytes(spark.read.parquet(posixpath.join(folder, "dictionary")).first()["dictionary"])
    return spark.read.parquet(posixpath.join(folder, "shards")), dictionary


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from the one frame that holds it; None if it is not there."""
    shards, dictionary = _stored(spark, folder)
    row = shards.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id) & F.array_contains("doc_ids", doc_id)).first()
    return row and next(read_shard(bytes(row["shard"]), dictionary, row["doc_ids"].index(doc_id))).tolist()


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    shards, dictionary = _stored(spark, folder)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, doc_ids, shard in zip(*(batch.column(c) for c in ("shard_id", "doc_ids", "shard"))):
                found = [(len(ids), zlib.crc32(ids.tobytes())) for ids in read_shard(shard.as_py(), dictionary)]
                lengths = np.array([n for n, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard_id.as_py()] * len(found), pa.int64()), pa.array(doc_ids.as_py(), pa.int64()),
                     pa.array(np.cumsum(lengths) - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array([c for _, c in found], pa.int64())],
                    ["shard_id", "doc_id", "within", "n_tokens", "ids_crc32"])

    before = F.sum("n_ids").over(Window.orderBy("shard_id").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard_id", F.coalesce(before, F.lit(0)).alias("before"))
    documents = shards.select("shard_id", "doc_ids", "shard").mapInArrow(opened, "shard_id long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return documents.join(starts, "shard_id").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the shards back, and tell where each document's ids lie."""
    folder = run_folder(spark, "token_store")
    write_tokens(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return stored_documents(spark, folder)
