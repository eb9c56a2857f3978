"""Packing against the tokenizer's own ids of every text, put end to end and cut."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ironwatch.llm import encoding, packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(encoding.default_tokenizer())


@pytest.mark.parametrize("length", [100, 128])
def test_pieces_hold_every_id_once_and_fill_all_sequences(spark, documents, tokenizer, length):
    pieces = packing.pack(documents.repartition(5), encoding.default_tokenizer(), length)
    rows = pieces.collect()
    assert set(pieces.columns) == {"doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"}
    whole = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
                   for _, t in documents.select("doc_id", "text").collect())

    # in the order of the stream, a piece with start 0 begins a document
    found, used = [], {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0) and r["length"] > 0
        used[r["sequence_id"]] = r["offset"] + r["length"]
        if r["start"] == 0:
            found.append([])
        assert len(found[-1]) == r["start"]
        found[-1] += np.frombuffer(r["ids"], "<u4").tolist()
        assert r["doc_tokens"] >= len(found[-1])
    assert sorted(map(tuple, found)) == whole
    total = sum(map(len, whole))
    assert sorted(used) == list(range(-(-total // length)))
    assert all(n == length for s, n in used.items() if s < max(used))

    packed = {r["sequence_id"]: r for r in packing.sequences(pieces, length).collect()}
    last = packed[max(used)]
    assert all(len(r["ids"]) == 4 * length for s, r in packed.items() if s < max(used))
    rest = total - length * max(used)
    assert last["n_tokens"] == rest
    assert len(last["ids"]) == 4 * (rest if rest & (rest - 1) == 0 else length)
    assert not any(np.frombuffer(last["ids"], "<u4")[rest:])


def test_last_sequence_of_a_power_of_two_is_not_padded(spark):
    few = spark.createDataFrame([(1, ""), (2, None), (3, ""), (4, "")], "doc_id long, text string")
    row, = packing.sequences(packing.pack(few, encoding.default_tokenizer(), 100)).collect()
    assert np.frombuffer(row["ids"], "<u4").tolist() == [2, 2, 2, 2]


def test_packed_documents(spark, small_dir):
    rows = packing.packed_documents(spark, small_dir)
    assert rows.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    text = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    tokenizer = Tokenizer.from_file(encoding.default_tokenizer())
    found = rows.collect()
    assert {r["doc_id"] for r in found} == set(text)
    for r in found[:100]:
        ids = tokenizer.encode(text[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert r["doc_tokens"] == len(ids)
        part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]


def test_nothing_to_pack(spark, nothing):
    pieces = packing.pack(nothing, encoding.default_tokenizer())
    assert pieces.count() == 0 and packing.sequences(pieces).count() == 0
