"""Main text of web pages, found with a wrapper inferred for each host.

Pages of a host come from few templates.  A wrapper describes them as one regular expression without alternatives:
page by page, token streams are aligned, and where they differ the wrapper gets a repeated group, an optional group or
a text slot.  Its text slots are then sorted into article and furniture: by the elements around them, and by whether
their text ever changes.

Tasks align the pages they hold and pass on one wrapper per host, so a host with a third of all pages is no group of
its own; these wrappers are aligned in turn, and each page is read with that of its host.
"""

from __future__ import annotations

import html as character_references
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.sources.tables import read

#: Comments, elements whose content is no text, and tags; a cut-off page may end inside any of them.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|iframe|object|textarea)\b.*?(?:</\1\s*>|\Z)"
                     r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)""",
                     re.I | re.S)
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_CONTAINERS = set("html head body main article section div nav header footer aside form dialog menu ul ol dl table "
                  "figure details fieldset select button center".split())
_FURNITURE = set("head nav footer aside form dialog menu select button fieldset".split())
#: Elements that end where another block begins.
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6".split())
#: Elements without content; they part blocks of text but say nothing about the template.
_VOID = set("area base br col embed hr img input link meta param source track".split())
#: Words of class and id attributes that mark furniture.
_SIGNS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
             "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
             "notices popup promo promoted promotion related replies reply respond share sharing sidebar signup skip "
             "social sponsor sponsored subscribe toolbar widget".split())
#: A class such as "has-sidebar" or "no-header" tells what is in an element or missing there, not what it is.
_ABOUT_CONTENT = set("has have no with without".split())
#: Those that mark what others have added to a page, however much of it there is.
_APART = set("ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus gdpr newsletter "
             "replies reply respond sponsor sponsored".split())
#: How sure it is that an element is furniture: all but those of SURE may turn out to hold the article.
_HINTED, _ADDED, _NAMED, _SURE = 1, 2, 3, 4
#: Share of a page's text above which such an element is no furniture.
_MOST = 0.75
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Longest run of tokens that is taken for the unit of a repetition.
UNIT_TOKENS = 8
#: Different pages that must show the same text in one place before it counts as part of the template.
TEMPLATE_PAGES = 3
#: Wrappers that a task holds before it passes them on.
_HOSTS = 5000


def read_page(page: str | None) -> tuple[list[str | tuple], list[tuple[str, str]]]:
    """Structure tokens of a page, and its blocks of text with the elements they stand in.  ``!`` marks furniture, and
    ``#`` a text slot, which goes by its place so that only texts in like places are aligned."""
    tokens, blocks, marks = _read(page, frozenset())
    if around := _around_article(blocks, marks):
        tokens, blocks, _ = _read(page, around)
    return tokens, blocks


def _around_article(blocks: list[tuple[str, str]], marks: list[tuple]) -> frozenset[int]:
    """Elements that look like furniture but are built around the article: those with ``main`` in them, with most of the
    page's text, or with the only article where little other text is left."""
    if not any(marks):
        return frozenset()
    total = free = free_article = 0
    held: dict[int, list] = {}  # sureness, characters, characters of articles, whether main is inside
    for (place, text), above in zip(blocks, marks):
        if any(sure == _SURE for _, sure, _ in above):
            continue
        total += len(text)
        names = _names(place)
        if not above:
            free += len(text)
            free_article += len(text) * ("article" in names or "main" in names)
        for number, sure, depth in above:
            own = held.setdefault(number, [sure, 0, 0, False])
            own[1] += len(text)
            own[2] += len(text) * ("article" in names[depth:])
            own[3] |= "main" in names[depth:]
    return frozenset(
        number for number, (sure, chars, article, main) in held.items()
        if main or chars > total * _MOST and (sure != _ADDED or not free)
        or sure in (_HINTED, _ADDED) and not free_article and article > free)


@lru_cache(maxsize=10_000)
def _names(place: str) -> list[str]:
    return [re.split("[.!]", element)[0] for element in place.split("/")]


def _read(page: str | None, around: frozenset[int]) -> tuple[list, list[tuple[str, str]], list[tuple]]:
    """Tokens and blocks, and for each block the marked elements above it: number, sureness and depth.  Elements with
    a number in ``around`` are not marked."""
    tokens: list = []
    blocks: list[tuple[str, str]] = []
    marks: list[tuple] = []
    stack: list[str] = []
    marked: list[tuple[int, int, int]] = []
    number = 0
    pieces: list[str] = []
    page = page or ""

    def end_block():
        text = " ".join(character_references.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(("/".join(stack), text))
            marks.append(tuple(marked))
            tokens.append("#" + "/".join(stack))

    at = 0
    for found in _MARKUP.finditer(page):
        pieces.append(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in _INLINE:
            continue
        end_block()
        opens, top = not found[2], re.split("[.!]", stack[-1])[0] if stack else ""
        if opens and top not in _CONTAINERS and (top == name or top in _PARAGRAPHS):
            stack.pop()  # an advert or the like that nobody has to close
            while marked[-1:] and marked[-1][2] >= len(stack):
                marked.pop()
        held = name in _CONTAINERS or name == top
        if opens and not held and name not in _VOID and found[4]:
            held = _element(name, found[4], stack)[1] == _SURE
        if not held:
            if opens and name not in _VOID:
                tokens.append(f"<{name}>")
        elif opens:
            element, sure = _element(name, found[4], stack)
            number += 1
            if sure and number not in around:
                marked.append((number, sure, len(stack)))
                element += "!"
            stack.append(element)
            tokens.append(f"<{stack[-1]}>")
        else:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if re.split("[.!]", stack[i])[0] == name), None)
            if depth is not None:
                tokens.append(f"</{stack[depth]}>")
                del stack[depth:]
                while marked and marked[-1][2] >= depth:
                    marked.pop()
    pieces.append(page[at:])
    end_block()
    return tokens, blocks, marks


def _element(name: str, attributes: str, stack: list[str]) -> tuple[str, int]:
    """Name and first class of an element, and how sure it is that it is furniture (0: it is none)."""
    values = [" ".join(filter(None, m)).lower() for m in _ATTRIBUTE.findall(attributes)]
    first = re.split("[^a-z]+", values[0].strip())[0] if values else ""
    label = name + (f".{first}" if first else "")
    inside = any(e.startswith(("article", "main")) for e in stack)
    if name in _FURNITURE or name == "header" and not inside:
        return label, _HINTED if name in ("form", "fieldset") else _SURE
    if not values or name in ("html", "body", "main", "article"):
        return label, 0
    classes = " ".join(values).split()
    words = {w for c in classes if not _ABOUT_CONTENT & set(parts := re.split("[^a-z]+", c)) for w in parts} & _SIGNS
    if not words or inside and words <= {"header"}:
        return label, 0
    if words & _APART:
        # "comments" and "ad-banner" say what the element is, "comments-area" what it may have to do with
        said = any(c in _APART or _SIGNS.issuperset(re.split("[^a-z]+", c)) for c in classes)
        return label, _SURE if said else _ADDED
    return label, _NAMED if words & set(classes) else _HINTED


def fold(tokens: Iterable) -> list:
    """Turn runs that repeat themselves into repeated groups."""
    out: list = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(UNIT_TOKENS, len(out) - 1) + 1):
            unit = tuple(out[-size:])
            if out[-size - 1] == ("+", unit):
                del out[-size:]
                break
            if len(out) >= 2 * size and tuple(out[-2 * size:-size]) == unit:
                out[-2 * size:] = [("+", unit)]
                break
    return out


def align(a: list, b: list) -> list:
    """One wrapper for what either of two describes."""
    groups = sorted({t for t in (*a, *b) if isinstance(t, tuple)}, key=lambda g: -len(g[1]))
    a, b = _grouped(a, groups), _grouped(b, groups)
    out: list = []
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += a[a1:a2]
            continue
        for part in (a[a1:a2], b[b1:b2]):
            optional = all(isinstance(t, tuple) and t[0] == "?" for t in part)
            out += part if optional else [("?", tuple(part))]
    return fold(out)


def _grouped(tokens: list, groups: list[tuple]) -> list:
    """Where one side repeats or leaves out what the other has once, use the group on both sides."""
    out, at = [], 0
    while at < len(tokens):
        group = next((g for g in groups if tuple(tokens[at:at + len(g[1])]) == g[1]), None)
        out.append(group or tokens[at])
        at += len(group[1]) if group else 1
    return out


class Wrapper:
    """The wrapper of a host: ``tokens``, and for each place of text up to TEMPLATE_PAGES hashes of different pages that
    have it, and the hash of its text while that is always the same.  Pages with the same text are one page."""

    def __init__(self, tokens: list | None = None, texts: dict[str, list] | None = None):
        self.tokens, self.texts = tokens, texts or {}
        self.seen: set[tuple] = set()

    def add(self, other: Wrapper) -> None:
        key = tuple(other.tokens)
        if key not in self.seen:
            self.seen.add(key)
            self.tokens = other.tokens if self.tokens is None else align(self.tokens, other.tokens)
        for place, (pages, text) in other.texts.items():
            own = self.texts.setdefault(place, [[], text])
            if len(own[0]) < TEMPLATE_PAGES:
                own[0] = sorted({*own[0], *pages})[:TEMPLATE_PAGES]
            own[1] = text if own[1] == text else None

    @classmethod
    def of_page(cls, page: str | None) -> Wrapper:
        tokens, blocks = read_page(page)
        texts: dict[str, list] = {}
        whole = xxhash.xxh3_64_intdigest("\n".join(text for _, text in blocks))
        for place, text in blocks:
            texts[place] = [[whole], xxhash.xxh3_64_intdigest(text) if place not in texts else None]
        return cls(fold(tokens), texts)

    def places(self) -> tuple[list[str], list[str]]:
        """Where the text slots of the article stand, and all that are no furniture, for pages without an article."""
        slots = {place for place in _slots(self.tokens or []) if "!" not in place}
        changing = [p for p in slots if p not in self.texts or self.texts[p][1] is None
                    or len(self.texts[p][0]) < TEMPLATE_PAGES]
        article = [p for p in slots if re.search("(^|/)(article|main)", p)]
        return sorted(article or changing), sorted(changing)

    def dump(self) -> str:
        return json.dumps([self.tokens, self.texts])

    @classmethod
    def load(cls, text: str) -> Wrapper:
        tokens, texts = json.loads(text)
        tuples = lambda t: (t[0], tuple(map(tuples, t[1]))) if isinstance(t, list) else t
        return cls(list(map(tuples, tokens)), texts)


def _slots(tokens: Iterable) -> Iterator[str]:
    for token in tokens:
        if isinstance(token, tuple):
            yield from _slots(token[1])
        elif token.startswith("#"):
            yield token[1:]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each ``host`` of ``pages`` (``host``, ``html``): ``article`` and ``other``, the places of text
    to read, and ``wrapper``, the whole expression as JSON."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                found.setdefault(host, Wrapper()).add(Wrapper.of_page(page))
            if len(found) > _HOSTS:
                yield pd.DataFrame([(h, w.dump()) for h, w in found.items()], columns=["host", "wrapper"])
                found = {}
        if found:
            yield pd.DataFrame([(h, w.dump()) for h, w in found.items()], columns=["host", "wrapper"])

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper = Wrapper()
        for part in sorted(parts["wrapper"]):
            wrapper.add(Wrapper.load(part))
        article, other = wrapper.places()
        return pd.DataFrame([(parts["host"].iloc[0], article, other, wrapper.dump())],
                            columns=["host", "article", "other", "wrapper"])

    return pages.select("host", "html").mapInPandas(partial, "host string, wrapper string").groupBy("host") \
        .applyInPandas(whole, "host string, article array<string>, other array<string>, wrapper string")


def extracted_text(page: str | None, article: Iterable[str], other: Iterable[str]) -> str:
    """The blocks of a page that stand in the given places, joined by one space.  A page with none there has nothing but
    what its host repeats, and keeps all that is no furniture."""
    blocks = read_page(page)[1]
    for places in (set(article), set(other), {place for place, _ in blocks if "!" not in place}):
        if chosen := [text for place, text in blocks if place in places]:
            return " ".join(chosen)
    return ""


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``main_text``, their columns as they were.

    Pages without a host in their address share one wrapper.  A null or empty page has an empty text, and so has one
    with nothing but menus, headers, footers and the like.  Cut-off pages are read as far as they go."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1)), F.lit(""))
    wrappers = infer_wrappers(pages.select(host.alias("host"), "html"))

    def texts(htmls: pd.Series, articles: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([extracted_text(*row) for row in zip(htmls, articles, others)], dtype=object)

    main = F.pandas_udf(texts, "string")(pages["html"], wrappers["article"], wrappers["other"])
    return pages.join(wrappers, host == wrappers["host"]).select(*[pages[f"`{c}`"] for c in pages.columns],
                                                               main.alias("main_text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    pages = with_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
