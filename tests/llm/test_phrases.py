"""Phrase mining against counting every phrase of every piece."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ironwatch.llm import phrases


def counted(rows, least):
    """All phrases and word totals of (lang, text), counted one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    return {p: c for p, c in counts.items() if c >= least}, totals


def scored(rows, least, keep):
    counts, totals = counted(rows, least)
    out = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or any(
                lang == other and 100 * c >= 80 * a and len(longer) > len(words)
                and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                for (other, longer), c in counts.items()):
            continue
        score, _, l, r = min((2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k,
                              counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
                  for lang, found in out.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:keep]))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, some of them very common, in several languages."""
    random.seed(8)
    words = ["the", "The", "of", "é", "straße", "x\x00y", "\x1f", " ", "ab", "cd", "ef", "gh"]
    marks = [" "] * 12 + ["\t", ". ", ",", "\n", "\r\n", " ! ", "  "]
    make = lambda n: "".join(random.choices(words, [9, 2, 6, 3, 1, 1, 1, 1, 2, 2, 2, 2])[0] + random.choice(marks)
                             for _ in range(n))
    rows = [(random.choice(["en", "en", "de", None, ""]), make(random.choice([0, 1, 3, 60]))) for _ in range(400)]
    return rows + [("en", None), ("en", ""), ("en", " \t."), ("fr", "only once here"), ("en", "ab cd " * 4000)] + rows[:9]


@pytest.mark.parametrize("least, keep", [(30, 2000), (4, 2000), (1, 5)])
def test_phrases_match_a_full_count(spark, texts, least, keep):
    rows = [(i, t, lang, "s") for i, (lang, t) in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, count string").repartition(5)
    found = phrases.collocations(frame, least, keep)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == scored(texts, least, keep)


def test_common_words_are_spread(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "COMMON_SHARE", 0.1)  # "the" and "of", "ab" and "cd"
    frame = spark.createDataFrame([(lang, t) for lang, t in texts], "lang string, text string")
    filled = frame.fillna({"lang": "und"})
    assert {r["lead"] for r in phrases._suffixes(filled, phrases.word_counts(filled)).collect()} == {2, 3, 4}
    assert sorted(map(tuple, phrases.collocations(frame).collect())) == scored(texts, 30, 2000)


def test_routes_are_never_split(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "SORTED_ROWS", 4)
    routes = [1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 4, 5, 5, 6]
    batches = [pa.RecordBatch.from_pydict({"route": routes[i:i + 3]}) for i in range(0, len(routes), 3)]
    tables = [t["route"].to_pylist() for t in phrases._whole_routes(iter(batches))]
    assert sum(tables, []) == routes and len(tables) > 2
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))


def test_parts_of_equal_words():
    keys = np.array([[1, 2, 3, 0], [1, 2, 4, 5], [1, 2, 4, 5], [2, 2, 0, 0]])
    row, length, weight = phrases.equal_parts(keys, np.array([2, 1, 1, 1]), 2, 2)
    found = {tuple(keys[r, :n].tolist()): w for r, n, w in zip(row, length, weight)}
    assert found == {(1, 2): 4, (1, 2, 3): 2, (1, 2, 4): 2, (1, 2, 4, 5): 2}


def test_words_are_frequent_but_no_phrase_is(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    frame = spark.createDataFrame([("en", " ".join(rng.choices(words, k=1200)))], "lang string, text string")
    assert phrases.collocations(frame).count() == 0


def test_no_texts(spark, nothing):
    assert phrases.collocations(nothing).count() == 0
