"""Frequent phrases whose words belong together, for each language.

Every place in a text where two frequent words follow each other begins a suffix, kept to the longest phrase wanted.
Suffixes are routed by their leading words, so that all occurrences of a phrase meet, and sorted there by a multikey
three-way quicksort: rows are split by one word at a time into those before, equal to and after a pivot, and those that
are equal go on to the next word.  The size of an equal part is the count of its phrase; parts below the least count
hold no phrase and are abandoned.

Suffixes of words that are very common everywhere would crowd one task.  They are routed by further words as well; the
counts of their shorter phrases are then sums over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironwatch.llm.encoding import slices
from ironwatch.llm.storage import stored
from ironwatch.llm.words import text_bytes
from ironwatch.sources.tables import read

WORDS, LEAST, KEPT, SCALE, COVERED = 4, 30, 2000, 2_000_000, 80
UNKNOWN = "und"
#: A word is common if it makes up more than this share of all words, or occurs more often than this.
COMMON_SHARE, COMMON = 1 / 500, 10_000_000
#: Bits of the filter that tells tasks which words are frequent; words that share a bit cost time, not exactness.
FILTER_BITS = 1 << 24
#: Suffixes that are sorted together; all that share a route are.
SORTED_ROWS = 500_000

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_GAP, _END = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")], _KIND[list(b".,;:!?\n\v\f\r")] = _GAP, _END


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of each word in order, and whether it begins a piece: a text, or
    what follows a punctuation mark or line end."""
    values, bounds = text_bytes(texts)
    kinds = np.append(_KIND[values], _END)
    inside = kinds == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][inside[bounds[:-1]]]  # a word at the very start of a text, even if the last one ends in a word
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    lengths = np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else []
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[values[inside[:-1]]])]).dictionary_encode()
    kinds[bounds[:-1]] |= 4  # texts end pieces too
    pieces = np.searchsorted(np.flatnonzero(kinds >= _END), starts, "right")
    return words.dictionary, words.indices.to_numpy(), np.diff(pieces, prepend=-1) > 0


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for rows in slices(batch):
            for lang in pc.unique(rows["lang"]):
                yield lang.as_py(), rows["text"].filter(pc.equal(rows["lang"], lang))


def _repeated(text: str, count: int) -> pa.Array:
    return pa.array([text] * count, pa.string())


def word_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``word`` and ``count`` of the words that occur ``least`` times in a language, and with a null word the
    number of all its words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, numbers, _ = words_of(texts)
            counts = np.append(np.bincount(numbers, minlength=len(words)), len(numbers))
            yield pa.RecordBatch.from_pydict({
                "lang": _repeated(lang, len(counts)), "count": counts,
                "word": pa.concat_arrays([words.cast(pa.string()), pa.nulls(1, pa.string())])})

    return documents.mapInArrow(count, "lang string, count long, word string").groupBy("lang", "word") \
        .agg(F.sum("count").alias("count")).where((F.col("count") >= least) | F.col("word").isNull())


def _frequent_filter(counts: DataFrame) -> np.ndarray:
    """One bit for each hash of a frequent word."""
    place = F.pmod(F.xxhash64("lang", "word"), F.lit(FILTER_BITS)) + 1
    blocks = counts.where("word is not null").groupBy(F.bitmap_bucket_number(place).alias("block")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for block in blocks:
        bits[block["block"] - 1] = np.frombuffer(block["bits"], np.uint8)
    return bits.ravel()


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """The same 64-bit hashes as Spark's ``xxhash64(lang, word)``, unsigned."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _suffixes(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Suffixes of two to WORDS frequent words: ``lang``, ``words``, ``count`` (in one slice of texts), ``lead`` (words
    that decide the route) and ``route``."""
    context = documents.sparkSession.sparkContext
    total = counts.where("word is null").agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("word").isNotNull() & (F.col("count") > min(total * COMMON_SHARE, COMMON))) \
        .select(F.xxhash64("lang", "word").alias("h")).collect()
    shared = context.broadcast((_frequent_filter(counts), np.array([r["h"] for r in common], np.int64).view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, common = shared.value
        for lang, texts in _by_language(batches):
            words, numbers, begins = words_of(texts)
            hashes = np.append(_hashes(lang, words), np.uint64(0))
            place = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
            frequent = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)[numbers]
            rows, amounts = _distinct_suffixes(numbers, begins, frequent, len(words))
            if not len(rows):
                continue
            wide = np.append(np.isin(hashes[:-1], common), False)[rows]
            lead = 2 + (wide[:, 0] & wide[:, 1]) * (1 + wide[:, 2].astype(np.int32))
            route = np.zeros(len(rows), np.uint64)
            for k in range(WORDS):
                route = (route * np.uint64(0x9E3779B97F4A7C15)) ^ np.where(k < lead, hashes[rows[:, k]], np.uint64(0))
            known = pa.concat_arrays([words.cast(pa.string()), pa.array([""])])
            joined = pc.binary_join_element_wise(*[known.take(pa.array(rows[:, k])) for k in range(WORDS)], " ")
            yield pa.RecordBatch.from_pydict({
                "lang": _repeated(lang, len(rows)), "words": pc.ascii_rtrim(joined, " "), "count": amounts,
                "lead": lead.astype(np.int32), "route": (route >> np.uint64(32)).astype(np.uint32).view(np.int32)})

    return documents.mapInArrow(cut, "lang string, words string, count long, lead int, route int")


def _distinct_suffixes(numbers: np.ndarray, begins: np.ndarray, frequent: np.ndarray, none: int) \
        -> tuple[np.ndarray, np.ndarray]:
    """Each different run of two to WORDS frequent words of one piece, as rows of word numbers that end in ``none``,
    and how often it occurs."""
    follows = np.zeros(len(numbers) + WORDS, bool)  # the word before belongs to the same run
    follows[1:len(numbers)] = ~begins[1:] & frequent[1:] & frequent[:-1]
    at = np.flatnonzero(follows[1:len(numbers) + 1])
    numbers = np.append(numbers, np.full(WORDS, none)).astype(np.int64)
    columns, joined = [numbers[at], numbers[at + 1]], np.ones(len(at), bool)
    for k in range(2, WORDS):
        joined &= follows[at + k]
        columns.append(np.where(joined, numbers[at + k], none))
    code = np.zeros(len(at), np.int64)
    halves = []
    for k in range(0, WORDS, 2):  # numbered two words at a time, to fit into 64 bits
        pairs, half = np.unique(columns[k] * (none + 1) + columns[k + 1], return_inverse=True)
        halves.append(pairs)
        code = code * max(len(pairs), 1) + half
    code, amounts = np.unique(code, return_counts=True)
    first, second = halves[0][code // max(len(halves[1]), 1)], halves[1][code % max(len(halves[1]), 1)]
    return np.stack([first // (none + 1), first % (none + 1), second // (none + 1), second % (none + 1)], 1), amounts


def equal_parts(keys: np.ndarray, weights: np.ndarray, lead: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of the rows of ``keys`` (words as positive numbers, 0 behind the last).

    Gives a row of each part that is equal in its first words, how many words those are, from two on, and its weight.
    Parts lighter than ``least`` are abandoned, except where they could go on elsewhere: rows with the same first
    ``lead`` words are all here, those with fewer in common need not be."""
    found, open_parts = [], [(np.arange(len(keys)), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        same = column == pivot
        parts = [(rows[same], depth + 1)]
        if len(parts[0][0]) < len(rows):
            parts += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        for part, (some, equal) in enumerate(parts):
            if not len(some) or (part == 0 and pivot == 0):
                continue
            weight = weights[some].sum()
            # words that the phrases still to be found here have at least
            if weight < least and max(equal + (part > 0), 2) >= lead:
                continue
            if part == 0 and equal >= 2:
                found.append((some[0], equal, weight))
            if equal < keys.shape[1]:
                open_parts.append((some, equal))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def phrase_counts(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``count`` of all phrases of one to WORDS words that occur ``least`` times within pieces
    of ``documents`` (``lang``, ``text``), and ``lang`` and ``n``, the number of all words."""
    counts = stored(word_counts(documents, least))
    suffixes = _suffixes(documents, counts).repartition("route").sortWithinPartitions("route")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_routes(batches):
            for lang in pc.unique(rows["lang"]):
                for lead in range(2, WORDS + 1):
                    some = rows.filter(pc.and_(pc.equal(rows["lang"], lang), pc.equal(rows["lead"], lead)))
                    if len(some):
                        yield _sorted_counts(some, lang.as_py(), lead, least)

    schema = "lang string, phrase string, count long"
    found = suffixes.mapInArrow(sort, schema).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    single = counts.where("word is not null").select("lang", F.col("word").alias("phrase"), "count")
    return single.union(found.where(F.col("count") >= least)), \
        counts.where("word is null").select("lang", F.col("count").alias("n"))


def _whole_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by route in tables of some SORTED_ROWS, none of which splits a route."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= SORTED_ROWS:
            routes = batch["route"].to_numpy()
            end = int(np.searchsorted(routes, routes[-1]))  # where the last route begins
            if end or len(waiting) > 1 and waiting[-2]["route"][-1].as_py() != routes[0]:
                yield pa.Table.from_batches([*waiting[:-1], batch.slice(0, end)])
                waiting, size = [batch.slice(end)], len(batch) - end
    if size:
        yield pa.Table.from_batches(waiting)


def _sorted_counts(rows: pa.Table, lang: str, lead: int, least: int) -> pa.RecordBatch:
    texts = rows["words"].combine_chunks()
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().to_numpy()
    keys = np.zeros((len(rows), WORDS), np.int32)
    keys[np.arange(WORDS) < lengths[:, None]] = words.indices.to_numpy() + 1
    row, length, count = equal_parts(keys, rows["count"].to_numpy(), lead, least)
    known = pa.concat_arrays([pa.array([""]), words.dictionary])
    columns = [known.take(pa.array(np.where(k < length, keys[row, k], 0))) for k in range(WORDS)]
    phrases = pc.ascii_rtrim(pc.binary_join_element_wise(*columns, " "), " ")
    return pa.RecordBatch.from_pydict({"lang": _repeated(lang, len(row)), "phrase": phrases, "count": count})


# ---------------------------------------------------------------- scores

def collocations(documents: DataFrame, least: int = LEAST, keep: int = KEPT) -> DataFrame:
    """The ``keep`` phrases of each language whose words belong together most.

    A phrase of ``a`` occurrences is cut where its parts, with ``l`` and ``r`` occurrences, make it score lowest:
    SCALE * a / (l + r), rounded down; the first such cut counts.  Phrases that mostly occur inside a longer one are left
    out: those with COVERED percent of their count.  A null ``lang`` is UNKNOWN, null and empty texts have no words; a
    language without such phrases has no rows.  Repeated rows count as often as they occur."""
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    phrases, totals = phrase_counts(texts, least)
    phrases = stored(phrases)
    words = F.split("phrase", " ")
    several = phrases.withColumn("words", words).where(F.size("words") > 1)
    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = several.select("lang", "phrase", F.col("count").alias("a"), "words",
                          F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"),
                join(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    score = F.expr(f"cast({SCALE} as decimal(10, 0)) * cast(a as decimal(20, 0)) div "
                   "(cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start")
    inner = several.select("lang", "count", "words", starts) \
        .select("lang", "count", "words", "start", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("length")) \
        .where("length > 1 and length < size(words) and start + length <= size(words) + 1") \
        .groupBy("lang", join(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).join(totals, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all ``documents`` whose words belong together most, for each language."""
    return collocations(read(spark, tables_dir, "documents"))
