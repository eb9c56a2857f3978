"""Token ids in binary record files, with an offset index for shuffled reads.

A file is a run of records, each framed so that a reader can skip, check or start at any of them::

    length of the data   8 bytes
    masked CRC-32C of the length   4 bytes
    data   number of ids and bytes of an id, 4 bytes each; the token ids of one document; zeros up to 4 bytes
    masked CRC-32C of the data   4 bytes

All numbers are unsigned and little-endian.  Ids take 2 bytes where the vocabulary allows it.  This is the framing
that TFRecord readers expect.  Documents are range-partitioned by id, so each task writes one file and files follow
each other in document order.  The index (Parquet, one row per document) names the file and
offset of every record; Spark commits it, and only files it names count.  A task that is repeated after a lost
executor writes a new file, so a half-written one is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.llm.encoding import default_tokenizer, encoder, slices, with_end
from ironwatch.llm.storage import shared_folder
from ironwatch.sources.tables import read

END_ID = 1
_INDEX = "doc_id long, part int, file string, offset long, bytes long, n_tokens long, tokens_before long"
#: Records that are read together.
_RECORDS = 2500
#: Bytes of a record besides its ids: the frame, and the two numbers before the ids.
_FRAME, _HEAD = 16, 8


# ---------------------------------------------------------------- checksums

@lru_cache(maxsize=None)
def _shift(level: int) -> np.ndarray:
    """How CRC-32C moves on over 2**level words of zeros: a table for each half of the state."""
    if level:
        half = _shift(level - 1)
        return _advance(half.ravel(), half).reshape(2, 65536)
    state = np.arange(65536, dtype=np.uint32)
    tables = []
    for _ in range(2):
        for _ in range(16):
            state = (state >> 1) ^ np.where(state & 1, np.uint32(0x82F63B78), np.uint32(0))
        tables.append(state)
    return np.stack(tables[::-1])


def _advance(state: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0].take(state & 0xFFFF) ^ tables[1].take(state >> 16)


def masked_crc32c(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive records of ``counts`` (at least 1) 32-bit words each.

    The checksum is linear, so neighbours are joined pair by pair over all records at once: the left part moves on
    by the length of the right one.  Zeros in front of a record change nothing and make its count even."""
    words, counts = words.astype(np.uint32), counts.astype(np.int64)
    words[np.cumsum(counts) - counts] ^= np.uint32(0xFFFFFFFF)
    state, level = _advance(words, _shift(0)), 0
    while len(state) > len(counts):
        odd = counts & 1
        if odd.any():
            even = np.zeros(len(state) + odd.sum(), np.uint32)
            even[np.arange(len(state)) + np.repeat(np.cumsum(odd), counts)] = state
            state = even
        state = _advance(state[::2], _shift(level)) ^ state[1::2]
        counts, level = (counts + odd) // 2, level + 1
    crc = state ^ np.uint32(0xFFFFFFFF)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


# ---------------------------------------------------------------- files

def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The store behind a Spark path; Hadoop writes local ones as ``file:/x``."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and
                                  not uri.startswith("file://") else uri)


def framed(ids: np.ndarray, counts: np.ndarray, width: int) -> list[bytes]:
    """One record for each document; ``counts`` says how many of the ids it has, at least one."""
    sizes = record_sizes(counts, width) - _FRAME
    ends = np.cumsum(sizes)
    data = np.zeros(int(sizes.sum()) // width, f"<u{width}")
    first = (ends - sizes + _HEAD) // width
    data[np.arange(len(ids)) + np.repeat(first - np.cumsum(counts) + counts, counts)] = ids
    words = data.view("<u4")
    words[(ends - sizes) // 4], words[(ends - sizes) // 4 + 1] = counts, width
    heads = masked_crc32c(sizes.astype("<u8").view("<u4"), np.full(len(counts), 2)).astype("<u4")
    tails = masked_crc32c(words, sizes // 4).astype("<u4")
    whole, ends = data.tobytes(), ends.tolist()
    return [size.tobytes() + head.tobytes() + whole[start:end] + tail.tobytes()
            for size, head, start, end, tail in zip(sizes.astype("<u8"), heads, [0, *ends], ends, tails)]


def record_sizes(counts: np.ndarray, width: int) -> np.ndarray:
    """Bytes of records with so many ids of ``width`` bytes."""
    return _FRAME + _HEAD + -(-counts * width // 4) * 4


def checked_ids(records: list[bytes], name: str) -> list[bytes]:
    """The ids of each record as 4-byte integers, once its lengths and both checksums hold."""
    data = [np.frombuffer(r, np.uint8)[_FRAME - 4:-4] for r in records]
    sizes = np.array([len(d) for d in data])
    words = np.concatenate(data).view("<u4")
    starts = (np.cumsum(sizes) - sizes) // 4
    counts, width = words[starts].astype(np.int64), int(words[1])
    ids = [d[_HEAD:_HEAD + n * width].view(f"<u{width}") for d, n in zip(data, counts)] if width in (2, 4) else []
    stated = np.frombuffer(b"".join(r[:8] for r in records), "<u8")
    sums = np.frombuffer(b"".join(r[8:12] + r[-4:] for r in records), "<u4").reshape(-1, 2)
    if (not ids or (stated != sizes).any() or (record_sizes(counts, width) != sizes + _FRAME).any()
            or (masked_crc32c(stated.view("<u4"), np.full(len(data), 2)) != sums[:, 0]).any()
            or (masked_crc32c(words, sizes // 4) != sums[:, 1]).any()):
        raise ValueError(f"damaged record in {name}")
    return [i.astype("<u4").tobytes() for i in ids]


def write_token_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id`` and ``text`` of every document, append ``end_id`` and write record files in ascending
    ``doc_id`` order below ``folder``, which must not hold records yet.  Returns the index: ``doc_id``, ``part``
    (number of the file), ``file``, ``offset``, ``bytes``, ``n_tokens`` and ``tokens_before`` (tokens of earlier
    documents in the same file).

    A null text counts as empty and gives a record with the end id alone.  Rows with a null ``doc_id`` come first;
    rows that share one stay separate records.  No documents give an empty index.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = encoder(spec.value), TaskContext.get().partitionId()
        name, out, offset, before = f"{part:06d}-{uuid.uuid4().hex}.tokens", None, 0, 0
        for batch in batches:
            for rows in slices(batch):
                if out is None:
                    store, path = _open(folder)
                    store.create_dir(f"{path}/data", recursive=True)
                    out = store.open_output_stream(f"{path}/data/{name}")
                ids, counts = with_end(*encoding.encode(pc.fill_null(rows["text"], "")), end_id)
                width = 2 if max(encoding.full.get_vocab_size(), end_id + 1) <= 65536 else 4
                out.write(b"".join(framed(ids, counts, width)))
                sizes = record_sizes(counts, width)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "part": np.full(len(rows), part, np.int32), "file": [name] * len(rows),
                    "offset": offset + np.cumsum(sizes) - sizes, "bytes": sizes, "n_tokens": counts,
                    "tokens_before": before + np.cumsum(counts) - counts})
                offset, before = offset + int(sizes.sum()), before + int(counts.sum())
        if out is not None:
            out.close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _INDEX) \
        .write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all earlier documents) and ``ids`` (little-endian 32-bit integers) of every
    document, or of those in ``index``, a part of the written index in any order.  A damaged record ends the job."""
    whole = spark.read.parquet(f"{folder}/index")
    files = whole.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row per file
    before = files.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("_before"))
    rows = (whole if index is None else index).join(F.broadcast(before), "part")
    wanted = rows.select("doc_id", (F.col("_before") + F.col("tokens_before")).alias("start"), "file", "offset",
                         "bytes").repartition("file").sortWithinPartitions("file", "offset")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open(folder)
        for batch in batches:
            for name, rows in batch.groupby("file", sort=False):
                with store.open_input_file(f"{path}/data/{name}") as file:
                    for at in range(0, len(rows), _RECORDS):
                        part = rows.iloc[at:at + _RECORDS]
                        yield pd.DataFrame({"doc_id": part["doc_id"], "start": part["start"],
                                            "ids": _records(file, part["offset"], part["bytes"], name)})

    return wanted.mapInPandas(fetch, "doc_id long, start long, ids binary")


def _records(file, offsets: Iterable[int], sizes: Iterable[int], name: str) -> list[bytes]:
    records = []
    for offset, size in zip(offsets, sizes):
        file.seek(offset)
        records.append(file.read(size))
    return checked_ids(records, name)


# ---------------------------------------------------------------- jobs

def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all ``documents`` as token records and describe each from what the files hold: its place in the token
    stream, its length with the end id, and the CRC-32 of its ids."""
    return token_digests(read(spark, tables_dir, "documents"), tokenizer)


def token_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` to a new folder in the shared store and return ``doc_id``, ``start``, ``n_tokens`` and
    ``ids_crc32`` of each record read back.  ``tokenizer`` defaults to the word tokenizer in TOKENIZER_DIR."""
    spark = documents.sparkSession
    folder = shared_folder(spark, "tokens")
    write_token_records(documents, folder, tokenizer or default_tokenizer())
    records = read_token_records(spark, folder)
    return records.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))
