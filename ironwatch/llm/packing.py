"""Documents packed into token sequences of one length: concatenate and cut.

All documents form one stream of tokens, cut every ``length`` tokens, so at most the last sequence needs padding.  The
stream is never in one place.  A first pass encodes the documents where they are and writes their ids with the number
of tokens before them in their partition.  Prefix sums over the totals of the partitions, one row for each, give every
document its place in the stream, and with it all cuts.  Each piece between two cuts is a record that says which part
of which document lies where in which sequence, as attention masks need it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.llm.encoding import default_tokenizer, encoder, slices, with_end
from ironwatch.llm.storage import shared_folder
from ironwatch.sources.tables import read

LENGTH, END_ID, PAD_ID = 4096, 2, 0
_ENCODED = "doc_id long, part int, before long, n long, ids binary"


def encoded(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """The ids of every document, ``end_id`` last, as little-endian 32-bit integers, written to the shared folder once;
    ``part`` is its partition and ``before`` counts the ids ahead of it there."""
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = encoder(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids, counts = with_end(*encoding.encode(pc.fill_null(rows["text"], "")), end_id)
                ends = np.concatenate([[0], np.cumsum(counts)])
                data = pa.py_buffer(ids.astype("<u4"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "part": np.full(len(rows), part, np.int32), "before": before + ends[:-1],
                    "n": counts, "ids": pa.BinaryArray.from_buffers(
                        pa.binary(), len(rows), [None, pa.py_buffer((4 * ends).astype(np.int32)), data])})
                before += int(ends[-1])

    folder = shared_folder(spark, "encoded")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, _ENCODED) \
        .write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut the stream of all ``documents`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    One row for each piece: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``
    (ids of the document, with its end id), ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian 32-bit integers).  A null or empty text is one piece with the end id alone.  Rows that share an id,
    or have none, are documents of their own.  No documents give no pieces."""
    rows = encoded(documents, tokenizer, end_id)
    totals = rows.groupBy("part").agg(F.sum("n").alias("total"))  # one row for each partition
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset"))
    placed = rows.join(F.broadcast(offsets), "part").withColumn("at", F.col("offset") + F.col("before"))

    def piece(sequence_id):
        start = F.greatest(sequence_id * length - F.col("at"), F.lit(0))
        count = F.least((sequence_id + 1) * length - F.col("at"), F.col("n")) - start
        return F.struct(
            start.alias("start"), count.alias("length"), F.col("n").alias("doc_tokens"),
            sequence_id.alias("sequence_id"), (F.col("at") + start - sequence_id * length).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * count).cast("int")).alias("ids"))

    number = lambda token: F.floor(token / length)
    touched = F.sequence(number(F.col("at")), number(F.col("at") + F.col("n") - 1))
    return placed.select("doc_id", F.inline(F.transform(touched, piece)))


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = PAD_ID) -> DataFrame:
    """``sequence_id``, ``n_tokens`` and ``ids`` of the sequences that :func:`pack` has cut.  The last one is padded
    with ``pad_id`` to ``length``, unless the number of its tokens is a power of two."""
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "ids"))), F.lit(b""),
                         lambda whole, piece: F.concat(whole, piece["ids"]))
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    even = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    padded = F.rpad("ids", F.lit(4 * length), F.lit(pad_id.to_bytes(4, "little")))
    return whole.select("sequence_id", "n_tokens", F.when(even, F.col("ids")).otherwise(padded).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of all ``documents`` lies in sequences of LENGTH tokens, with the CRC-32 of its ids."""
    pieces = pack(read(spark, tables_dir, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
