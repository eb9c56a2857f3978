"""Near-duplicate documents by 64-bit fingerprints.

A fingerprint (SimHash) is the bitwise majority over the hashes of a text's word shingles, so similar texts differ
in few bits.  Two fingerprints that differ in at most three bits agree in at least five of their eight bytes.  The
inverted index lists fingerprints under the bytes they hold at given positions; pairs that meet in a list are
tallied by the positional bytes they share, those with five or more are verified bit by bit.

A list for one byte would hold a 256th of all fingerprints.  The index therefore posts each fingerprint under fourteen
sets of four byte positions, chosen so that any three positions are missing from one set; no link is lost,
and a list holds a 2**32th of unrelated fingerprints.  Groups of near copies still share lists.  A list that grows
long is indexed again by the eight half-bytes that are left, so that no list exceeds 2**16 fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.columns import free_name
from ironwatch.llm.components import connected_components
from ironwatch.llm.storage import stored
from ironwatch.sources.tables import read

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in a list before it is indexed again by half-bytes.
LONG_LIST = 4096
_SHINGLES = 1 << 18
#: The 14 planes of the cube {0..7}: each three of the eight positions lie in exactly one of them, and so do the
#: three positions that may differ; the other four, a plane too, then agree.
_PLANES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the XXH64 (seed 42) bits of all word shingles, repeats included, as a signed integer.  Words are
    split at ASCII white space and A-Z is lower-cased.  A text of fewer words is one shingle; without words: 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _SHINGLES):  # a very long text takes bounded memory
        part = words[at:at + _SHINGLES + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(fingerprints, "long")(text)


def _posted(fingerprints: DataFrame, masks: list[int], *under: str) -> DataFrame:
    """Each fingerprint once for every mask, with the bits that the mask keeps."""
    lists = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                                for i, m in enumerate(masks)]))
    return fingerprints.select(*under, "fp", lists.alias("_list")).select(*under, "fp", "_list.*")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _byte_masks() -> list[int]:
    return [sum(0xFF << 8 * i for i in plane) for plane in _PLANES]


def _half_byte_masks(mask: int) -> list[int]:
    """Finer lists within the list of ``mask``: its bits and four of the eight half-bytes outside it."""
    free = [4 * h for h in range(16) if not mask >> 4 * h & 1]
    return [mask | sum(0xF << free[i] for i in plane) for plane in _PLANES]


def links_in_list(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Tie each fingerprint of a list to the smallest one reachable within the list.  A search from one fingerprint
    to the next compares it with those not reached yet, so a group of near copies costs little more than its size."""
    rest, links = np.sort(fingerprints), []
    while len(rest) > 1:
        root, rest, front = rest[0], rest[1:], [rest[0]]
        while front and len(rest):
            one = front.pop()
            shared = (rest.view(np.uint8).reshape(-1, 8) == np.array([one]).view(np.uint8)).sum(1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count((rest[near] ^ one).view(np.uint64)) <= max_bits
            found = rest[near].tolist()
            links += [(f, int(root)) for f in found]
            front += found
            rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values within ``max_bits`` (3 at most) of each other,
    directly or through further ones."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees links of up to 3 differing bits")
    lists = _posted(fingerprints, _byte_masks())
    sizes = lists.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = lists.join(sizes, ["mask", "bits"])
    short = shared.where(F.col("n") <= long_list).select("mask", "bits", "fp")
    long = shared.where(F.col("n") > long_list)
    finer = F.array(*[F.array(*[F.lit(_signed(h)) for h in _half_byte_masks(m)]) for m in _byte_masks()])
    again = long.select("mask", "fp", F.posexplode(F.get(finer, F.col("mask"))).alias("finer", "keep")) \
        .select((F.col("mask") * 100 + F.col("finer") + 100).alias("mask"),
                F.col("fp").bitwiseAND(F.col("keep")).alias("bits"), "fp")
    groups = short.union(again).groupBy("mask", "bits").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)

    def tie(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in links_in_list(np.asarray(fps, np.int64), max_bits)]
                          for fps in lists])

    found = F.pandas_udf(tie, "array<struct<a:long,b:long>>")("fps")
    return groups.select(F.explode(found).alias("link")).select("link.*").distinct()


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` (``fp`` and ``first_id``) with ``root``, which all fingerprints of a group share."""
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    return stored(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                  .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``documents``: the smallest
    ``doc_id`` reachable over fingerprints that differ in at most ``max_bits`` bits.

    Null and empty texts have fingerprint 0 and link like others.  A null ``doc_id`` gets its group's id, which is
    null only if no member has one.  Exact copies meet in one distinct fingerprint before any list is built.
    """
    docs = stored(documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")))
    rooted = _rooted(docs.groupBy("fp").agg(F.min("doc_id").alias("first_id")), max_bits)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return docs.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                         "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``; one without an id stays only if
    no other of its group has one.  Rows that share an id are told apart by their texts."""
    row = F.xxhash64("text")
    docs = stored(documents.select("doc_id", row.alias("_row"),
                                   fingerprint_column(F.col("text"), SHINGLE_WORDS).alias("fp")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = _rooted(docs.groupBy("fp").agg(F.min(place).alias("first_id")), MAX_BITS) \
        .groupBy("root").agg(F.min("first_id").alias("first")) \
        .select(F.col("first.doc_id").alias("_doc"), F.col("first._row").alias("_text"))
    name = free_name(documents, "_row")
    named = documents.withColumn(name, row)
    return named.join(kept, named["doc_id"].eqNullSafe(kept["_doc"]) & (named[name] == kept["_text"]), "left_semi") \
        .dropDuplicates(["doc_id", name]).drop(name)
