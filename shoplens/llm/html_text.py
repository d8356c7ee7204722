"""Extract the main text of web pages with wrappers learned from pages of the same host.

A page is read as a stream of containers and text blocks, written as an
expression of text slots in which neighbouring blocks of one kind are a
repeated group. The expressions of a host are aligned one after the other
into its wrapper: what only some of them have becomes optional. The wrapper's
slots tell which container holds the host's articles, and that container's
text is taken from every page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

TOKEN = re.compile(r"""(?isx) <!--.*?(?:-->|\Z)
    | <(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][a-z0-9:-]*)((?:[^'"<>]|"[^"]*"|'[^']*')*+)>
    | <[!?][^<>]*>""")
NAMED = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table blockquote figure button fieldset".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr figcaption address caption summary details".split())
ARTICLE = frozenset(("article", "main", "blogpost", "articlebody", "post-content", "entry-content"))
# Containers that hold something else than the article, by element and by class, id or role.
# A name counts only as a whole: "site-footer" is a footer, but "has-comments" and "content-sidebar" tell of a layout.
OTHER_ELEMENTS = frozenset("head nav header footer aside button".split())
# These are left out too, unless they hold most of a page's text: some sites put whole pages in a form.
FORMS = frozenset("form fieldset".split())
NEVER_OTHER = frozenset("html body main article".split())
_OTHER = r"""(?: ads? | adverts? | advertisement | sponsor(?:ed)? | promo | banner | cookies? | consent | gdpr | notices? | alert
    | popup | modal | sidebar | side-?bar | menu | nav | navbar | navigation | breadcrumbs? | header | footer | comments? | disqus | repl(?:y|ies)
    | responses | share | sharing | social | related | recommended | feedback | discussion | newsletter | subscribe | signup | login | search | widget | toolbar )"""
_PLACE = r"""(?: site | page | main | top | bottom | global | primary | secondary | post | posts | entry | article | articles | user | google | js | wp
    | wrap | wrapper | container | inner | outer | box | block | area | section | list | item | items | links? | buttons? | form | bar | slot | unit | text | thread )"""
OTHER_NAMES = re.compile(rf"(?ix) [^a-z]*+ (?: {_PLACE} [^a-z]++ )* {_OTHER} (?: [^a-z]++ (?: {_PLACE} | {_OTHER} ) )* [^a-z]*+")
# Only these can be a host's article container; text of lists, tables, quotes and sections belongs to what holds them.
WHOLE = frozenset("html body main article div form fieldset".split())
MOST = 0.8             # of a wrapper's text, for a container to hold the article
ALIGNED_AT_ONCE = 16   # parts that a host's expressions are first aligned in


@lru_cache(maxsize=20_000)
def _labelled(name: str, attributes: str, in_article: bool) -> str:
    """An element and its names, marked with ``!`` if it holds no article text, or ``?`` if it is a form, which may.

    What an article calls its header is the place of its title.
    """
    names = sorted({w for v in NAMED.findall(attributes) for w in v.strip("\"'").lower().split()}) if attributes else []
    other = name in OTHER_ELEMENTS and not (in_article and name == "header")
    other = other or name not in NEVER_OTHER and any(OTHER_NAMES.fullmatch(n) for n in names if not (in_article and "header" in n))
    return ("!" if other else "?" if name in FORMS else "") + ".".join([name, *names]).replace("/", "_")


def _is_article(label: str) -> bool:
    return not label.startswith("!") and bool(ARTICLE & set(label.split(".")))


def _read(page: str) -> Iterator[tuple[tuple[str, ...], str, str]]:
    """(containers, element, text) of every block that has text; forms aren't judged yet."""
    stack, element, parts, at = [], "", [], 0
    for m in [*TOKEN.finditer(page), None]:
        parts.append(page[at:m.start() if m else len(page)])
        name = (m[3] or "").lower() if m else "html"
        at = m.end() if m else at
        if name not in BLOCKS:
            if name == "br" or (m and m[1]):
                parts.append(" ")
            continue
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield tuple(label for label, *_ in stack), element, text
        parts, opens = [], m and not m[2]
        in_article = bool(stack) and stack[-1][2]
        label = (_labelled if len(m[4]) < 500 else _labelled.__wrapped__)(name, m[4], in_article) if opens else ""
        element = name if opens else ""
        if name in CONTAINERS:
            if opens and not m[4].endswith("/"):
                stack.append((label, name, in_article or _is_article(label)))
            elif not opens and any(n == name for _, n, _ in stack):
                while stack.pop()[1] != name:
                    pass
        elif label.startswith("!"):
            element = "!" + name


def blocks(page: str | None) -> list[tuple[str, str, str]]:
    """(containers, element, text) of every block that has text, in page order; white space is one space.

    Containers and elements that hold no article text begin with ``!``.
    """
    found = list(_read(page or ""))
    held, total = Counter(), 0
    for path, _, text in found:
        total += len(text)
        for i, label in enumerate(path):
            if label.startswith("?"):
                held[path[:i + 1]] += len(text)

    @lru_cache(maxsize=None)
    def judged(path: tuple[str, ...]) -> str:
        return "/".join(("" if 2 * held[path[:i + 1]] >= total else "!") + c[1:] if c.startswith("?") else c for i, c in enumerate(path))

    return [(judged(path), element, text) for path, element, text in found]


def expression(page: str | None) -> tuple[list[str], list[int]]:
    """A page's text slots, neighbours of one kind as one repeated slot, and the characters in each."""
    slots, chars = [], []
    for containers, element, text in blocks(page):
        slot = f"{containers}:{element}"
        if slots and slots[-1].rstrip("+") == slot:
            slots[-1] = slot + "+"
        else:
            slots.append(slot)
            chars.append(0)
        chars[-1] += len(text)
    return slots, chars


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """One wrapper for both: slots [kind, characters, pages]; slots of fewer pages than all are optional."""
    kinds = [[slot[0].rstrip("+") for slot in w] for w in (wrapper, other)]
    merged = []
    for how, a, b, c, d in SequenceMatcher(None, *kinds, autojunk=False).get_opcodes():
        if how == "equal":
            merged += [[max(x[0], y[0]), x[1] + y[1], x[2] + y[2]] for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            merged += wrapper[a:b] + other[c:d]
    return merged


def _aligned(rows: pd.DataFrame) -> list[list]:
    wrapper: list[list] = []
    for slots, chars, pages in zip(rows["slots"], rows["chars"], rows["pages"]):
        wrapper = align(wrapper, [list(s) for s in zip(slots, chars, pages)])
    return wrapper


def article_container(wrapper: list[list]) -> str:
    """The containers that lead to a host's articles: marked as such, or else the innermost that hold most of the text.

    Among marked ones text counts by its logarithm for each page. Otherwise a
    slot counts for no more text a page than the slots of most pages have
    together. So one huge page doesn't outweigh the others.
    """
    marked: dict[str, tuple[float, float]] = {}
    others = []
    for slot, chars, pages in wrapper:
        path, _, element = slot.rpartition(":")
        path = path.split("/")
        if element.startswith("!") or any(c.startswith("!") for c in path):
            continue
        at = next((i for i, c in enumerate(path) if ARTICLE & set(c.split("."))), None)
        if at is None:
            others.append((path, chars, pages))
        else:
            key = "/".join(path[:at + 1])
            all_chars, most_pages = marked.get(key, (0, 0))
            marked[key] = (all_chars + chars, max(most_pages, pages))
    if marked:
        return max(marked, key=lambda k: (marked[k][1] * math.log1p(marked[k][0] / marked[k][1]), k))
    most_pages = max((pages for *_, pages in others), default=0)
    usual = sum(chars / pages for _, chars, pages in others if 2 * pages >= most_pages)
    below: dict[str, float] = {}
    total = 0.0
    for path, chars, pages in others:
        if path == [""]:
            continue
        text = pages * min(chars / pages, usual)
        total += text
        for i, c in enumerate(path):
            if c.split(".")[0] not in WHOLE:
                break
            key = "/".join(path[:i + 1])
            below[key] = below.get(key, 0.0) + text
    return max((k for k in below if below[k] >= MOST * total), key=len, default="")


def article_text(page: str | None, container: str) -> str:
    """Text of the container's blocks, one a line; of a page without it, by the page's own wrapper."""
    found = [(path, text) for path, element, text in blocks(page) if "/!" not in f"/{path}/{element}"]
    inside = [text for path, text in found if path == container or path.startswith(container + "/")] if container else []
    if not inside and found:
        slots, chars = expression(page)
        own = article_container([[s, c, 1] for s, c in zip(slots, chars)])
        inside = [text for path, text in found if not own or path == own or path.startswith(own + "/")]
    return "\n".join(inside)


def host_of(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(host, wrapper, container) of every host; wrapper has each slot's kind, characters and pages.

    Pages with equal expressions are counted together first, and a host's
    different expressions are aligned in parts before the parts are, so no
    task sees all pages of a large host.
    """
    @F.pandas_udf("slots array<string>, chars array<double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([expression(t) for t in texts], columns=["slots", "chars"])

    found = materialize(pages.select(host_of(url).alias("host"), of(F.col(page)).alias("e")).select("host", "e.*"), "page_expressions")
    sums = found.select("host", "slots", F.posexplode("chars").alias("at", "chars")).groupBy("host", "slots", "at").agg(
        F.sum("chars").alias("chars"), F.count("*").cast("double").alias("pages"))
    slots = F.array_sort(F.collect_list(F.struct("at", "chars", "pages")))
    distinct = sums.groupBy("host", "slots").agg(slots.alias("s")).select(
        "host", "slots", F.transform("s", lambda s: s["chars"]).alias("chars"), F.transform("s", lambda s: s["pages"]).alias("pages"),
        F.pmod(F.xxhash64("slots"), F.lit(ALIGNED_AT_ONCE)).alias("part"))
    schema = "host string, slots array<string>, chars array<double>, pages array<double>"

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.lexsort([rows["slots"].map(str), -rows["pages"].map(max)])]
        return pd.DataFrame([(rows["host"].iloc[0], *map(list, zip(*_aligned(rows))))], columns=["host", "slots", "chars", "pages"])

    whole = distinct.groupBy("host", "part").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)

    @F.pandas_udf("string")
    def container(slots: pd.Series, chars: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([article_container(list(zip(*x))) for x in zip(slots, chars, pages)], dtype=object)

    return whole.select("host", F.arrays_zip("slots", "chars", "pages").alias("wrapper"), container("slots", "chars", "pages").alias("container"))


def main_texts(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """pages with ``main_text``: the article's blocks, one a line; empty for a page without text.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    are left out by the element or name of their block or container. A null page is an
    empty one, and pages without a host share one wrapper.
    """
    known = materialize(wrappers(pages, url, page).select(F.col("host").alias("_host"), "container"), "page_wrappers")

    @F.pandas_udf("string")
    def extract(texts: pd.Series, containers: pd.Series) -> pd.Series:
        return pd.Series([article_text(t, c or "") for t, c in zip(texts, containers)], dtype=object)

    joined = pages.withColumn("_host", host_of(url)).join(known.withColumnRenamed("container", "_container"), "_host", "left")
    return joined.withColumn("main_text", extract(F.col(page), F.col("_container"))).drop("_host", "_container")
