"""Operators on documents against brute-force versions, exact round trips and hand-made cases."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from ironwatch.llm import decontaminate, encoding, licenses, line_chunks, simhash, token_records
from ironwatch.llm.storage import shared_folder


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(documents):
    rows = documents.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest number over every link until nothing can change
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(rows))]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
                for g in set(group)}
    expected = sorted((str(r.doc_id), f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicate_groups(documents).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == expected


def test_long_lists_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(300)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    split = simhash.connected_components(simhash.fingerprint_links(frame, long_list=5)).collect()
    whole = dict(simhash.links_in_list(np.array(signed), 3))
    assert {r.node: r.root for r in split if r.node != r.root} == whole


def test_one_document_of_each_group_stays(documents):
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    ids = {i for i, _ in rows}
    assert len(rows) == len(set(rows)) and 5 in ids and not {60, 61, None} & ids
    assert (4, "another text under a known id") in rows and sum(i == 4 for i, _ in rows) == 2
    prints = [plain_fingerprint(t) for _, t in rows]
    everything = [plain_fingerprint(r.text) for r in documents.collect()]
    assert all((a ^ b).bit_count() > 3 for i, a in enumerate(prints) for b in prints[:i])
    assert all(any((a ^ b).bit_count() <= 3 for b in prints) for a in everything)


def test_benchmark_windows(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "x ONE two three-four five six seven eight nine TEN y", 1), (2, "one two three four five six seven eight nine", 1),
        (3, "a short one; shorter one", 1), (4, None, 1), (5, "", 1), (6, item, 1)], "doc_id long, text string, contamination int")
    found, column = decontaminate.contamination(docs, bench)
    rows = {r.doc_id: r[-1] for r in found.select("doc_id", column).collect()}
    assert {k: (v.n_words, v.n_hit, v["items"]) for k, v in rows.items()} == {
        1: (12, 10, ["1"]), 2: (9, 0, []), 3: (5, 2, ["2"]), 4: (0, 0, []), 5: (0, 0, []), 6: (11, 11, ["1"])}
    assert decontaminate.character_spans("x ONE two, y", [1, 3]) == [(2, 9)]
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    several, column = decontaminate.contamination(docs, bench, automaton_chars=10)
    assert {r[0]: r[1] for r in several.select("doc_id", column).collect()} == rows


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums():
    assert crc32c(b"123456789") == 0xE3069283
    counts = np.array([1, 2, 3, 8, 1, 77])
    words = np.random.default_rng(0).integers(0, 2**32, counts.sum(), dtype=np.uint32)
    ends = np.cumsum(counts)
    plain = [crc32c(words[e - n:e].tobytes()) for e, n in zip(ends, counts)]
    masked = [((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF for c in plain]
    assert token_records.masked_crc32c(words, counts).tolist() == masked


def test_token_records_round_trip(spark, documents):
    path = encoding.default_tokenizer()
    folder = shared_folder(spark, "test")
    index = token_records.write_token_records(documents, folder, path)
    records = token_records.read_token_records(spark, folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    encode = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    expected = sorted((str(r.doc_id), encode(r.text)) for r in documents.collect())
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in records) == expected
    sizes = [len(r.ids) // 4 for r in records]
    assert [r.start for r in records] == [sum(sizes[:i]) for i in range(len(sizes))]
    ids = [r.doc_id for r in records if r.doc_id is not None]
    assert ids == sorted(ids)
    some = token_records.read_token_records(spark, folder, index.where("doc_id = 5")).collect()
    assert [zlib.crc32(r.ids) for r in some] == [zlib.crc32(r.ids) for r in records if r.doc_id == 5]


def test_white_space_outside_ascii_shifts_no_words():
    with open(encoding.default_tokenizer(), encoding="utf-8") as file:
        encoder = encoding.Encoder(file.read())
    for texts in (["prix\u00a0net \u00a0 \u00e9t\u00e9"], ["prix\u00a0net", "\u00a0", "\u00e9t\u00e9 net"],
                  ["a\u3000b\u00b4c \u2003 \u2009 \u00fcber \u00b4 \u200b \u0301 na\u00efve"]):
        ids, counts = encoder.encode(pa.array(texts))
        whole = [encoder.full.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(whole, []) and counts.tolist() == list(map(len, whole))


def test_encoder_agrees_with_the_tokenizer_on_any_text():
    with open(encoding.default_tokenizer(), encoding="utf-8") as file:
        encoder = encoding.Encoder(file.read())
    random.seed(2)
    signs = "ab'sStTrReEvVmMlLdD12 .,-\n\t\u0327\u0301éİıßǅΣς٣½中あ\u1161\u1100\u200d\ufeff\x1c\x85\u3000😀ﬁ’क\u093f"
    texts = ["".join(random.choices(signs, k=random.randint(0, 30))) for _ in range(5000)]
    texts += ["", " ", "'re", "''s", "<|endoftext|>", "a<|startoftext|>b <|endoftext|", "long" * 5000, "I've we'll " * 3000]
    ids, counts = encoder.encode(pa.array(texts))
    whole = [encoder.full.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(whole, []) and counts.tolist() == list(map(len, whole))


def test_clashing_columns_stay(spark, documents):
    extra = documents.selectExpr("*", "1 AS _row", "2 AS _cuts", "3 AS _doc", "4 AS contamination")
    bench = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    for kept in (simhash.drop_near_duplicates(extra), decontaminate.drop_contaminated(extra, bench),
                 line_chunks.drop_repeated_chunks(extra).drop("removed_lines")):
        assert kept.columns == extra.columns
        assert {(r["_row"], r["_cuts"], r["_doc"], r["contamination"]) for r in kept.collect()} == {(1, 2, 3, 4)}


def test_short_answers_reject_no_document(spark):
    docs = spark.createDataFrame([(1, "yes we can"), (2, "so " + " ".join(f"w{i}" for i in range(10)))], "doc_id long, text string")
    items = [("a", "Yes"), ("b", "can"), ("c", " ".join(f"W{i}" for i in range(10)))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()] == [1]


def test_slices_hold_whole_texts():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 50, "", "c" * 6, "d" * 6]})
    parts = [s["text"].to_pylist() for s in encoding.slices(batch, size=12)]
    assert sum(parts, []) == batch["text"].to_pylist() and len(parts) == 3


def test_damaged_record_is_noticed():
    record = token_records.framed(np.array([5, 6, 7]), np.array([3]), 2)[0]
    assert np.frombuffer(token_records.checked_ids([record], "x")[0], "<u4").tolist() == [5, 6, 7]
    with pytest.raises(ValueError, match="damaged"):
        token_records.checked_ids([record[:-6] + bytes([record[-6] ^ 1]) + record[-5:]], "x")


def test_repeated_passages(spark):
    passage = [f"line {i} of a passage" for i in range(12)]
    texts = ["\n".join(["own start", *passage, "own end"]), "\n".join(["other", "start", "here", *passage]), None, "", "one\ntwo"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, cuts int")
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert {i: rows[i].text for i in (0, 2, 3, 4)} == {0: texts[0], 2: None, 3: "", 4: texts[4]}
    left = rows[1].text.split("\n")
    assert rows[1].removed_lines == 15 - len(left) >= 4 and left[:2] == ["other", "start"]


def test_passages_of_any_length_are_removed_whole(spark):
    passages = {n: [f"line {i} of the passage of {n}" for i in range(n)] for n in range(2, 21)}
    passages[3][1] = ""  # a blank line inside
    first = "\n".join(line for n, p in passages.items() for line in [f"before {n}", *p])
    copies = [(n * 10 + k, "\n".join([f"own {n} {k}", *p, f"end {n} {k}"])) for n, p in passages.items() for k in range(3)]
    again = [(900, "a\na\na\na"), (901, "b\nb\nb"), (902, "\n".join(passages[9]) + "\n\n")]
    docs = spark.createDataFrame([(1, first), *copies, *again], "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.removed_lines) for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert rows == {1: (first, 0), 900: ("a\na", 2), 901: ("b\nb\nb", 0), 902: ("", 11)} | {
        n * 10 + k: (f"own {n} {k}\nend {n} {k}", n) for n in passages for k in range(3)}


def test_chunks_are_cut_alike_wherever_a_passage_stands(spark):
    passage = [f"line {i} of a long passage" for i in range(60)]
    digests = [{c["digest"] for c in line_chunks.line_chunks("\n".join([*before, *passage, "end"]))}
               for before in ([], ["one"], ["one", "two", "", "three"])]
    assert len(set.intersection(*digests)) >= min(map(len, digests)) - 3 >= 8
    text = "\n".join(passage)
    docs = spark.createDataFrame([(1, text), (2, "own\n" + text)], "doc_id long, text string")
    cuts = line_chunks.repeated_chunks(docs).first()["cuts"]
    assert max(c["end"] - c["start"] for c in cuts) > 2 and len(cuts) < 40
    assert all(c["passage"] == "\n".join(passage[c["start"] - 1:c["end"] - 1]) for c in cuts)


def test_licences_are_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "nothing here"), ("a/b/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\ncode"), ("a/c/COPYING.txt", "Licensed under CC BY-NC 4.0."),
        ("a/c/d/w.py", ""), ("top.py", "the license of this"), (None, "Released under the MIT License")], "path string, text string")
    rows = {r.path: (r.license, r.decided_by) for r in licenses.scan_licenses(files).collect()}
    assert rows == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("MIT", "a/LICENSE"),
        "a/b/z.py": ("Apache-2.0", "a/b/z.py"), "a/c/COPYING.txt": ("CC-BY-NC-4.0", "a/c/COPYING.txt"),
        "a/c/d/w.py": ("CC-BY-NC-4.0", "a/c/COPYING.txt"), "top.py": (None, None)}


def test_notices_over_several_lines_are_found(spark):
    header = ("/* shop.c - prices\n *\n * This {} is free software: you can redistribute it and/or modify\n"
              " * it under the terms of the GNU {}General Public License as published by\n"
              " * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version.\n"
              " *\n * This program is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY.\n */\nint a;")
    kinds = {"GPL-2.0": ("program", "", "2"), "GPL-3.0": ("program", "", "3"), "LGPL-2.1": ("library", "Lesser ", "2.1"),
             "LGPL-3.0": ("library", "Lesser ", "3"), "AGPL-3.0": ("program", "Affero ", "3")}
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("plain.c", "int b;\nint c;"),
                                   *((f"{k}.c", header.format(*v)) for k, v in kinds.items())], "path string, text string")
    rows = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    assert rows == {"LICENSE": "MIT", "plain.c": "MIT"} | {f"{k}.c": k for k in kinds}


def test_empty_tables(spark, nothing):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(nothing).count() == 0
    assert decontaminate.drop_contaminated(nothing, bench).count() == 0
    assert token_records.token_digests(nothing).count() == 0
    assert line_chunks.drop_repeated_chunks(nothing).count() == 0
    assert licenses.scan_licenses(nothing.selectExpr("source AS path", "text")).count() == 0
