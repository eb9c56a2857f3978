"""Find benchmark passages inside documents.

Test questions and answers are normalised to lower-case words and cut into windows of ten words.  All windows go
into one Aho-Corasick automaton, which every task builds from a broadcast copy of the benchmark, so a document is
read once however many windows there are and no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.llm.columns import free_name
from ironwatch.llm.storage import stored
from ironwatch.sources.tables import read

WINDOW_WORDS = 10
#: Characters of benchmark text in one automaton (some 350 bytes of memory each, in every Python worker).  More text
#: takes more passes.
AUTOMATON_CHARS = 1_000_000

#: Bytes of UTF-8 text that belong to words: ASCII letters and digits, and everything outside ASCII.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_FOUND = "struct<n_words:bigint,n_hit:bigint,hits:array<int>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only are folded) as UTF-8; a null text has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_automaton(items: list[tuple[str | None, str | None]], window: int, short_items: bool = True
                    ) -> ahocorasick.Automaton:
    """Every window of ``window`` consecutive item words, with its length and the items that hold it.  An item of
    fewer words is one window, or none without ``short_items``; an item without words has none."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1 if words and short_items else 0, len(words) - window + 1)):
            part = words[start:start + window]
            _, ids = owners.setdefault(_searchable(part), (len(part), set()))
            if item_id is not None:
                ids.add(item_id)
    automaton = ahocorasick.Automaton()
    for key, value in owners.items():
        automaton.add_word(key, value)
    if owners:
        automaton.make_automaton()
    return automaton


def _searchable(words: list[bytes]) -> str:
    """Words between single blanks, one character for each byte, so that matches begin and end at word limits."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def scan(words: list[bytes], automaton: ahocorasick.Automaton) -> tuple[list[int], set[str]]:
    """Positions of the words inside any window, as flat [start, end) pairs, and the items found."""
    if not len(automaton) or not words:
        return [], set()
    line, found, spaces = _searchable(words), set(), None
    hit = None
    for end, (length, ids) in automaton.iter(line):
        if hit is None:
            spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
            hit = np.zeros(len(words) + 2, np.int8)
        after = int(np.searchsorted(spaces, end))  # words that end before this blank
        hit[after - length + 1:after + 1] = 1
        found |= ids
    return ([] if hit is None else np.flatnonzero(np.diff(hit)).tolist()), found


def _scanner(items, window: int, short_items: bool):
    @F.pandas_udf(_FOUND)
    def found(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(items.value, window, short_items)
        for texts, earlier_hits, earlier_items in batches:
            rows = []
            for text, hits, ids in zip(texts, earlier_hits, earlier_items):
                words = words_of(text)
                spans, more = scan(words, automaton)
                if hits is not None and len(hits):
                    spans = _united(spans, hits)
                rows.append((len(words), sum(spans[1::2]) - sum(spans[::2]), spans,
                             sorted(more.union(ids if ids is not None else ()))))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])
    return found


def _united(spans: list[int], others) -> list[int]:
    """Union of two lists of flat [start, end) pairs."""
    out: list[int] = []
    pairs = sorted([*zip(spans[::2], spans[1::2]), *zip(map(int, others[::2]), map(int, others[1::2]))])
    for start, end in pairs:
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                  automaton_chars: int = AUTOMATON_CHARS, short_items: bool = True) -> tuple[DataFrame, Column]:
    """``documents`` with one more column, and that column: a struct of ``n_words``, ``n_hit`` (words inside
    benchmark windows), ``hits`` (their positions as flat [start, end) pairs) and ``items`` (sorted ids of the items
    found).

    ``benchmark`` has ``item_id`` and ``text``.  It is broadcast in blocks of at most ``automaton_chars``
    characters; each block is one pass over the documents, whose findings the next pass extends.  Items of fewer words
    than a window count as a whole, or not at all without ``short_items``.  Null and empty texts have no words and no
    hits; repeated items count once; an empty benchmark finds nothing.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text") + 1), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // automaton_chars))
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    name = free_name(documents, "contamination")
    out = documents.withColumn(name, F.lit(None).cast(_FOUND))
    for k in range(blocks):
        rows = [tuple(r) for r in items.where(block == k).collect()]  # at most about automaton_chars characters
        found = _scanner(spark.sparkContext.broadcast(rows), window, short_items)
        out = out.withColumn(name, found(F.col(text), F.col(name)["hits"], F.col(name)["items"]))
        if k < blocks - 1:
            out = stored(out)  # or else one task would hold the automata of all passes
    return out, F.col(name)


def character_spans(text: str, hits: list[int]) -> list[tuple[int, int]]:
    """Map word positions to [start, end) offsets in the original text, for cutting or showing the passages."""
    at = [m.span() for m in _WORD.finditer(text)]
    return [(at[start][0], at[end - 1][1]) for start, end in zip(hits[::2], hits[1::2])]


def passage_offsets(text: Column, hits: Column) -> Column:
    """Column form of :func:`character_spans`: an array of ``start`` and ``end``."""
    def offsets(texts: pd.Series, all_hits: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e} for s, e in character_spans(t, h)] if t and h is not None else []
                          for t, h in zip(texts, all_hits)])
    return F.pandas_udf(offsets, "array<struct<start:int,end:int>>")(text, hits)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie inside benchmark windows, and which items they come from.  Row for row
    with ``documents``, repeated rows included."""
    docs, found = contamination(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                read(spark, tables_dir, "benchmark"))
    return docs.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
        passage_offsets(F.col("text"), found["hits"]).alias("passages"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they were.  Items of fewer words than a window,
    such as the answer "yes", reject no document."""
    scanned, found = contamination(documents, benchmark, short_items=False)
    return scanned.where(found["n_hit"] == 0).select(*[scanned[f"`{c}`"] for c in documents.columns])
