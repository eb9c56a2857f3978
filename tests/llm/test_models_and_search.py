"""Classifiers by held-out accuracy, mixing by its targets, vector search and page texts by plain versions."""

from __future__ import annotations

import math
import pickle
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ironwatch.llm import mixing, quality, topk, toxicity, wrappers


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: two languages of random words, a few invented insults, and marks after words as junk."""
    random.seed(5)
    words = {"en": ["the", "and", *("th" + str(i) * 2 for i in range(80))], "de": ["der", "und", *("sch" + "a" * (i % 9) + chr(97 + i % 26) for i in range(80))]}
    words = {k: [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in v] for k, v in words.items()}
    docs, labels = [], []
    for i in range(900):
        lang, toxic, good = random.choice(["en", "en", "en", "de"]), i % 5 == 0, i % 4 != 0
        text = random.choices(words[lang], k=random.randint(20, 80))
        if toxic:
            text[random.randrange(len(text))] = random.choice(["blorg", "snurf"])
        docs.append((i, " ".join(text if good else [w + "%%%" for w in text]).capitalize() + ".", lang))
        labels.append((i, int(good), int(toxic)))
    docs += [(900, None, None), (901, "", "en"), (None, "the and", "en")]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels + [(902, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int"))


def scores(docs, labels, column, folds, fold, label):
    from ironwatch.llm.labelled import in_fold
    rows = docs.join(labels, "doc_id").where(f"{label} IS NOT NULL").where(in_fold(folds, fold)) \
        .select(label, column.alias("score")).collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_toxic_texts_are_found(spark, labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity(docs, labels)
    y, p = scores(docs, labels, toxicity.toxicity_score(docs.text, model, spark), 4, 2, "toxic")
    assert len(y) > 100 and ((p >= 0.3) == y).mean() > 0.97
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 700 < kept.count() < 745


def test_toxicity_learns_from_all_labelled_texts(spark, labelled, monkeypatch):
    docs, labels = labelled
    monkeypatch.setattr(toxicity, "PART_ROWS", 200)  # several tasks
    rows = toxicity.labelled_texts(docs, labels)
    assert rows.rdd.getNumPartitions() > 2 and rows.count() == docs.join(labels, "doc_id").where("toxic IS NOT NULL") \
        .where("crc32(cast(cast(doc_id AS string) AS binary)) % 4 <> 2").count()
    words = {r["word"]: (r["toxic"], r["clean"]) for r in toxicity.count_words(rows).collect()}
    holds = [(r["toxic"], "blorg" in r["text"].lower()) for r in rows.collect()]
    assert words[crc32(b"blorg")] == (holds.count((1, True)), holds.count((0, True)))
    model = toxicity.train_toxicity(docs, labels)
    y, p = scores(docs, labels, toxicity.toxicity_score(docs.text, model, spark), 4, 2, "toxic")
    assert ((p >= 0.3) == y).mean() > 0.97


def test_toxicity_sends_no_more_to_the_driver_for_more_tasks(spark, labelled, monkeypatch):
    docs, labels = labelled
    frame, sent = type(docs), []
    for name in ("collect", "toPandas"):
        def counted(self, whole=getattr(frame, name)):
            out = whole(self)
            sent[-1] += len(pickle.dumps(out))
            return out
        monkeypatch.setattr(frame, name, counted)
    for rows in (300, 20):
        sent.append(0)
        monkeypatch.setattr(toxicity, "PART_ROWS", rows)
        toxicity.train_toxicity(docs, labels)
    assert 0 < sent[1] < 1.5 * sent[0]


def test_quality_from_positive_and_unlabelled_texts(spark, labelled):
    docs, labels = labelled
    model = quality.train_quality(docs, labels)
    assert 0.6 < model.prior < 0.9  # three quarters are good
    y, p = scores(docs, labels, quality.quality_score(docs.text, model, spark), 5, 0, "quality")
    assert ((p >= 0.5) == y).mean() > 0.95


def test_classifiers_without_labels(spark, labelled, nothing):
    docs, labels = labelled
    none = labels.where("false")
    for score in (toxicity.toxicity_score(docs.text, toxicity.train_toxicity(docs, none), spark),
                  quality.quality_score(docs.text, quality.train_quality(docs, none), spark)):
        assert docs.select(score.alias("s")).distinct().count() == 1
    assert toxicity.drop_toxic(nothing, none).count() == 0


def test_mixing_reaches_the_weights(spark, labelled):
    docs, labels = labelled
    weights = {"en": 0.5, "de": 0.5}
    rows = mixing.mixing_rates(docs, mixing.labelled_languages(docs, labels), weights).collect()
    assert len(rows) == docs.count()
    totals = sum(r._rate * r._tokens * np.array(r._member) for r in rows)
    assert np.allclose(totals / totals.sum(), [0.5, 0.5], atol=0.002) and min(r._rate for r in rows) >= 0
    mixed = mixing.remixed(docs, labels, weights)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}
    assert mixing.remixed(docs.where("false"), labels).count() == 0
    clashing = docs.withColumns({"_tokens": F.lit(1), "_member": F.lit(2), "whole": F.lit(3)})
    assert mixing.remixed(clashing, labels, weights).columns == clashing.columns


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (400, 20)).astype(np.float32)
    vectors[300:] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(50, vectors[50].tolist()), (500, None), (501, [None] * 20),
                                                              (502, [float("nan")] * 20), (None, vectors[1].tolist())]
    frame = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    ids = np.array([r[0] for r in rows[:401]])
    whole = np.floor(np.array([r[1] for r in rows[:401]], float) * 256).astype(np.int64)
    expected = []
    for i in np.flatnonzero(ids % 50 == 0):
        products = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -products)) if j != i][:5]
        expected += [(ids[i], n + 1, ids[j], products[j]) for n, j in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert topk.nearest(frame.where("false"), frame.where("false")).count() == 0


def test_main_text_of_pages(spark):
    """Made-up pages of one shop: menus, notices, comments and forms around articles of different shape."""
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div>{}<aside>More</aside><footer>&copy; 1</footer></body></html>")
    first = "<article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three</p><section class=comments><p>Nice!</p></section></article>"
    pages = spark.createDataFrame([
        (1, "http://h/1", page.format(first)), (2, "http://h/2", page.format("<article><h1>C</h1><p>x\n\n y<p>z</article>")),
        (3, "HTTP://H/3", page.format("<div>no article</div>")), (4, None, None), (5, "x", ""), (6, "http://h/4", page.format(first)[:250])],
        "page_id long, url string, html string")
    rows = {r.page_id: r.main_text for r in wrappers.with_main_text(pages).collect()}
    assert rows == {1: "A & B one two three", 2: "C x y z", 3: "no article", 4: "", 5: "", 6: rows[6]}
    assert rows[6].startswith("A & B")
    assert wrappers.with_main_text(pages.where("false")).count() == 0


def test_containers_around_the_article_are_no_furniture(spark):
    """Made-up pages."""
    side, text = "<div class='sidebar'>links</div>", "A text about bees that is longer than all the rest of its page"
    bodies = {
        "has": f"<div class='layout has-sidebar'>{side}<p>{text}</p></div>",
        "no": f"<div class='no-sidebar'><article>{text}</article></div>",
        "with": f"<div id='page' class='with-header'>{side}<main>{text}</main></div>",
        "left": f"<div class='layout-sidebar-left'>{side}<div><p>{text}</p></div></div>",
        "form": f"<form id='aspnetForm'><nav>menu</nav>{side}<div>{text}</div></form>",
        "comments": f"<article>{text}</article><div class='comments'><article>{text[:50]}</article></div>",
        "search": f"<form>find</form><div>{text}</div><div class='related-posts'><article>more</article></div>"}
    pages = spark.createDataFrame([(k, f"http://{k}.example/", f"<html><body><nav>top</nav>{b}</body></html>")
                                   for k, b in bodies.items()], "name string, url string, html string")
    rows = {r.name: r.main_text for r in wrappers.with_main_text(pages).collect()}
    assert rows == dict.fromkeys(bodies, text)


def test_what_others_added_stays_out_whatever_its_length(spark):
    """Made-up pages."""
    text = "A text about bees"
    many = "".join(f"<li><p>Comment {i}, which is rather long</p></li>" for i in range(30))
    bodies = {
        "comments": f"<div><p>{text}</p></div><section class='comments'>{many}</section>",
        "area": f"<div><p>{text}</p></div><div id='comments-area'><ol class='comment-list'>{many}</ol></div>",
        "inside": f"<article><p>{text}</p><div class='comments'><ul>{many}</ul></div></article>",
        "advert": f"<article><p class='advertisement'>Buy now</p><p>{text}</p><h3 class=ad-banner>Buy</h3></article>",
        "open": f"<article><p class='advertisement'>Buy now<p>{text}<p class='sponsored'>Buy</article>",
        "item": f"<article>{text}<ul><li class='ad'><p>Buy</p><p>now</p></li></ul></article>",
        "layout": f"<div class='with-comments'><div class='comments-open'><p>{text}</p></div></div>"}
    pages = spark.createDataFrame([(k, f"http://{k}.example/", f"<html><body><nav>top</nav>{b}</body></html>", 1, 2)
                                   for k, b in bodies.items()], "name string, url string, html string, _article int, host int")
    found = wrappers.with_main_text(pages)
    assert found.columns == [*pages.columns, "main_text"]
    assert {r.name: r.main_text for r in found.collect()} == dict.fromkeys(bodies, text)


def plain_score(model, text):
    """The classifier's convolution, place by place over one text."""
    words = [w.encode() for w in re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()]
    known = {int(h): model.table[i + 1] for i, h in enumerate(model.hashes)}
    places = [known.get(crc32(w), model.table[0]) for w in words] + [model.table[0]] * max(toxicity.WIDTHS)
    total = model.shift
    for k, width in enumerate(toxicity.WIDTHS):
        for f in range(toxicity.FILTERS):
            best = max(sum(float(places[at + j] @ model.filters[width][j][:, f]) for j in range(width))
                       for at in range(len(places) - width + 1))
            total += max(best + float(model.bias[width][f]), 0) * float(model.weights[k * toxicity.FILTERS + f])
    return 1 / (1 + math.exp(-total))


def test_score_of_a_text_is_the_same_alone_and_in_any_batch(labelled):
    docs, labels = labelled
    model = toxicity.train_toxicity(docs, labels)
    texts = [r["text"] for r in docs.limit(60).collect()] + ["", None, "unheard of", ""]
    texts = [t if t is None else re.sub("[^a-zA-Z0-9 ]", " ", t) for t in texts]
    alone = [float(model.score(pa.array([t], pa.string()))[0]) for t in texts]
    expected = [plain_score(model, t) for t in texts]
    assert alone == pytest.approx(expected, abs=1e-4) and max(alone) > 0.5 > min(alone)
    assert model.score(pa.array(texts)).tolist() == pytest.approx(alone, abs=1e-6)
    assert model.score(pa.array(texts[::-1])).tolist()[::-1] == pytest.approx(alone, abs=1e-6)


def test_repeated_pages_keep_their_text(spark):
    """Made-up pages without an article element: copies, a long common start, and a text that all pages share."""
    start = "word " * 60
    texts = {"copies": ["same text"] * 4, "start": [f"{start}{i}" for i in range(4)], "all": ["one text"] * 4}
    pages = spark.createDataFrame([
        (f"{k} {i}", f"http://{k}.example/{i}", f"<nav>{i if k == 'all' else 'top'}</nav><section><p>{t}</p></section>")
        for k, v in texts.items() for i, t in enumerate(v)], "name string, url string, html string")
    rows = {r.name: r.main_text for r in wrappers.with_main_text(pages).collect()}
    assert rows == {f"{k} {i}": t for k, v in texts.items() for i, t in enumerate(v)}


def test_alignment_finds_repeats_and_options():
    one, two = (wrappers.fold(t.split()) for t in ("<ul> <li> # <li> # </ul> #", "<ul> <li> # </ul> <h2> #"))
    assert wrappers.align(one, two) == ["<ul>", ("+", ("<li>", "#")), "</ul>", ("?", ("<h2>",)), "#"]
