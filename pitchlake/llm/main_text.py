"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block of the page is one line. Script, style and what the
markup marks as a menu, page header, footer, sidebar, notice, advert, form or reader
comment becomes a line without text. The text lengths are summed over a window that slides
along the lines: the sums surge where the main text begins and dive where it ends, and
what stands between is kept.

Where a page has an ``article`` or ``main`` element with text, only its lines have a
length, so its first line is the surge and its last one the dive, however short they are.
Elsewhere text in links counts nothing, a window must reach ``SURGE`` characters, and a
page that never does keeps its fullest stretch.

Character references are decoded, white space becomes one space, and lines are joined by
``\\n``. A page that is NULL, empty or without main text gives an empty text. Markup may be
cut off or badly nested.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 120

# Elements that are part of a line; all others end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text; a header does inside an article.
ASIDE = frozenset("aside button canvas dialog footer form menu nav noscript object select svg template".split())
ARTICLE = frozenset(["article", "main"])
# Words of a class, id or role that name such an element.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer disqus footer menu nav navbar navigation newsletter notice popup promo promotion"
    " related search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
COMMENTS = frozenset(["comment", "comments"])
# "has-sidebar" says something about the element's neighbours.
ABOUT_OTHERS = frozenset(["has", "no", "with", "without"])

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element, by its kind or by its class, id or role, holds no main text."""
    if name in ASIDE or (name == "header" and not in_article):
        return True
    # Articles have classes for their subjects too.
    words = COMMENTS if name in ARTICLE else ASIDE_NAMES
    for values in NAMES.findall(attributes):
        for label in "".join(values).lower().split():
            parts = re.split(r"[-_]+", label)
            if parts[0] not in ABOUT_OTHERS and (parts[0] in words or parts[-1] in words):
                return True
    return False


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Each line's text, how much of it is outside links, and whether it is in an article."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[tuple[str, bool]] = []
    link, articles, at = False, 0, 0
    aside, depth, closed = "", 0, True

    def end_line() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in parts)).split())
        linked = sum(len(part) for part, in_link in parts if in_link)
        lines.append((text, max(len(text) - linked, 0), articles > 0))
        parts.clear()

    for tag in MARKUP.finditer(page):
        if not aside and tag.start() > at:
            parts.append((page[at : tag.start()], link))
        at = tag.end()
        if not tag["name"]:
            continue
        name, opens = tag["name"].lower(), not tag["end"]
        if aside:
            if name == aside:
                depth += 1 if opens else -1
            # An element that is never closed ends where an article begins.
            cut = not closed and opens and name in ARTICLE
            if depth == 0 or cut:
                aside = ""
            if not cut:
                continue
        if name == "a":
            link = opens
        elif name == "br":
            parts.append((" ", link))
        if name not in INLINE:
            end_line()
            link = False
        if opens and name not in VOID and name not in ("html", "body") and is_aside(name, tag["attributes"], articles > 0):
            if name not in INLINE:
                end_line()
            aside, depth = name, 1
            closed = re.compile(f"</{re.escape(name)}\\b", re.IGNORECASE).search(page, at) is not None
            continue
        if name in ARTICLE:
            articles = max(articles + (1 if opens else -1), 0)
    if not aside:
        parts.append((page[at:], link))
    end_line()
    return lines


def main_text(page: str | None) -> str:
    lines = page_lines(page or "")
    marked = any(text and inside for text, _, inside in lines)
    lengths = [(len(text) if inside else 0) if marked else own for text, own, inside in lines]
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))
    surge = 1 if marked else max(min(SURGE, sums.max()), 1)
    # Window i ends at line i; a line is kept if one of the windows over it is full enough.
    full = np.convolve(sums >= surge, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1 :]
    return "\n".join(text for (text, _, inside), near in zip(lines, full, strict=False) if text and near and inside >= marked)


def extract_main_text(pages: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each in place of its markup."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (page, out)]

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p) for p in batch], dtype=object)

    return pages.select(*kept, texts(F.col(f"`{page}`")).alias(out))
