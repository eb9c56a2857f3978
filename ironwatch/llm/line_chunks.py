"""Remove multi-line passages that repeat across documents.

Texts are cut into chunks of a few lines where a rolling hash over the last lines says so.  The cuts depend on the lines
alone, so a repeated passage is cut alike wherever it stands, and its inner chunks are found again.  What is left of it at
both ends, and passages too short for a chunk, are found by a finer cut of every two neighbouring lines: of the chunks that
did not occur before, and over the ends of those that did.  So a passage of two and more lines is taken out from its first
line to its last.  Candidates have the same 128-bit BLAKE2b digest; lines are removed only if they equal those of the first
occurrence, which stays.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.storage import stored
from ironwatch.sources.tables import read


#: Lines that the rolling hash covers, its base, and how many of its values in 2**32 end a chunk: every fourth.
WINDOW, BASE, BORDER = 2, 0x01000193, 1 << 30


def chunk_ends(lines: list[str]) -> list[int]:
    """Numbers of the lines that begin a new chunk, and that after the last chunk.  A chunk has two lines at least; a
    single line left at the end belongs to none."""
    hashes = [crc32(line.encode()) for line in lines]
    ends, rolled, leaving = [0], 0, pow(BASE, WINDOW, 1 << 32)
    for i, value in enumerate(hashes):
        rolled = (rolled * BASE + value - (hashes[i - WINDOW] * leaving if i >= WINDOW else 0)) % (1 << 32)
        if i + 1 - ends[-1] >= 2 and (rolled < BORDER or i + 1 == len(lines)):
            ends.append(i + 1)
    return ends


def line_chunks(text: str | None) -> list[dict]:
    """``start`` (first line), ``end`` (line after the last) and ``digest`` of every chunk, and the same of the ``pairs``
    of neighbouring lines that begin in it.  Blank lines count only between others."""
    lines = (text or "").split("\n")
    full = [i for i, line in enumerate(lines) if line.strip()]

    def piece(first: int, last: int) -> dict:
        start, end = full[first], full[last] + 1
        return {"start": start, "end": end,
                "digest": blake2b("\n".join(lines[start:end]).encode(), digest_size=16).digest()}
    ends = chunk_ends([lines[i] for i in full])
    return [piece(a, b - 1) | {"pairs": [piece(i, i + 1) for i in range(a, min(b, len(full) - 1))]}
            for a, b in zip(ends, ends[1:])]


def _chunks(text: Column) -> Column:
    def chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([line_chunks(text) for text in texts], dtype=object)
    piece = "start:int,end:int,digest:binary"
    return F.pandas_udf(chunks, f"array<struct<{piece},pairs:array<struct<{piece}>>>>")(text)


def _with_first(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the place of the ``first`` occurrence of each that has been seen before, null for the others.  The
    first is that in the smallest ``doc_id``, then the one nearest to the start of the text; a chunk that overlaps it is no
    repetition."""
    place = F.struct("doc_id", "_row", "start", "end")
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first <> last").select("digest", "first")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("_row") == F.col("first._row"))
    apart = F.col("start") - F.col("first.start") >= F.col("end") - F.col("start")
    return chunks.join(first, "digest", "left").withColumn("first", F.when(~same_text | apart, F.col("first")))


def _passages(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``digest`` and the lines (``passage``) at each of ``places``."""
    def lines(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[{"digest": p["digest"], "passage": "\n".join(split[p["start"]:p["end"]])} for p in wanted]
                          for split, wanted in zip(((text or "").split("\n") for text in texts), places)], dtype=object)
    wanted = places.groupBy("doc_id", "_row").agg(F.collect_list(F.struct("digest", "start", "end")).alias("places")) \
        .select(F.col("doc_id").alias("_doc"), F.col("_row").alias("_text"), "places")
    held = documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["_doc"])
                          & (F.xxhash64(documents["text"]) == wanted["_text"]))
    found = F.pandas_udf(lines, "array<struct<digest:binary,passage:string>>")(documents["text"], wanted["places"])
    return held.select(F.inline(found)).dropDuplicates(["digest"])


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``_row`` and ``cuts`` (arrays of ``start``, ``end`` and the ``passage`` that the first occurrence holds)
    of every document that holds a chunk seen before.  ``_row`` tells apart texts that share an id; rows with the same id
    and text are one document."""
    texts = documents.where("text IS NOT NULL")
    chunks = _with_first(texts.select("doc_id", F.xxhash64("text").alias("_row"), F.inline(_chunks(F.col("text")))))
    # inside a repeated chunk nothing is left to find, only over its end
    open_pairs = F.when(F.col("first").isNotNull(), F.slice("pairs", -1, 1)).otherwise(F.col("pairs"))
    pairs = _with_first(chunks.select("doc_id", "_row", F.inline(open_pairs)))
    columns = ["doc_id", "_row", "start", "end", "digest", "first"]
    repeats = stored(chunks.select(columns).unionByName(pairs.select(columns)).where("first IS NOT NULL").distinct())
    passages = _passages(documents.select("doc_id", "text"), repeats.select("digest", "first.*").distinct())
    return repeats.join(passages, "digest").groupBy("doc_id", "_row") \
        .agg(F.collect_list(F.struct("start", "end", "passage")).alias("cuts"))


def _without(text: Column, cuts: Column) -> Column:
    """``text`` without the lines in ``cuts`` that equal their passage, and the number of lines ``removed``."""
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, passages: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *ranges in zip(texts, starts, ends, passages):
            if text is None:
                rows.append((None, 0))
                continue
            lines = text.split("\n")
            stays = np.ones(len(lines), bool)
            for start, end, passage in zip(*ranges):
                if "\n".join(lines[start:end]) == passage:
                    stays[start:end] = False
            left = [lines[i] for i in np.flatnonzero(stays)]
            if not any(line.strip() for line in left):
                left = []
            rows.append(("\n".join(left), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "removed"])
    return F.pandas_udf(cut, "text string, removed int")(text, cuts["start"], cuts["end"], cuts["passage"])


def drop_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated chunks in ``text``, and ``removed_lines`` beside it.

    A null text stays null and an empty one empty; a text of which only blank lines are left becomes empty.  Single
    lines stay, however common.  Other columns are kept as they are."""
    cuts = repeated_chunks(documents).select(F.col("doc_id").alias("_doc"), F.col("_row").alias("_text"),
                                            F.col("cuts").alias("_cuts"))
    joined = documents.join(cuts, documents["doc_id"].eqNullSafe(cuts["_doc"])
                            & (F.xxhash64(documents["text"]) == cuts["_text"]), "left")
    repeats = cuts["_cuts"].isNotNull()
    left = _without(F.when(repeats, documents["text"]), cuts["_cuts"])  # other texts need not be read
    text = F.when(repeats, left["text"]).otherwise(documents["text"])
    return joined.select(*[text.alias(c) if c == "text" else documents[f"`{c}`"] for c in documents.columns],
                         F.when(repeats, left["removed"]).otherwise(0).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier document, or an earlier place of the same, holds."""
    return drop_repeated_chunks(read(spark, tables_dir, "documents").select("doc_id", "text"))
