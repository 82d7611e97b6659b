"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per text block, and the text lengths of a sliding
window of lines are summed. The sums surge where a run of text begins and dive to zero
where it ends; the richest run is the article, with all others that hold a paragraph.
Boundaries of page furniture (menus, headers, footers, sidebars, notices, adverts, forms,
reader comments) leave a gap of empty lines wider than the window, so text on either side
never joins one run.

Defined results for odd input: a null or empty page, or one without text, gives an empty
string; unclosed tags end with the element that holds them; repeated pages each return
their text.
"""

from __future__ import annotations

import html as entities
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import read_corpus

WINDOW_LINES = 3
# A block of this length is a paragraph, not a label, a tagline or a link.
PARAGRAPH_CHARACTERS = 100

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is not page text at all; it is skipped as raw characters.
RAW = {"script", "style", "textarea", "noscript", "template", "svg", "iframe", "title", "object", "math", "xmp"}
# Elements that are page furniture wherever they stand.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
# Of these, the ones that end a run of text.
BORDERS = {"nav", "header", "footer", "menu"}
# Words in a class, id or role that mark an element as page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disclaimer", "discussion", "footer", "gdpr",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination",
    "popup", "promo", "promotion", "recommended", "related", "replies", "reply", "responses", "search", "share",
    "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that may stand beside these in an article. With any other word, as in "related-work" or
# "notice-period", the element belongs to the text.
PLACE_WORDS = {
    "area", "bar", "block", "bottom", "box", "container", "content", "form", "inline", "inner", "item", "items", "left",
    "link", "links", "list", "main", "outer", "page", "panel", "post", "right", "section", "site", "slot", "text", "top",
    "unit", "wrap", "wrapper",
}
# Words that say what surrounds an element, as in "has-sidebar", not what it is.
_LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+", re.I)
# Elements that may stand in a head, besides raw ones; any other ends it.
HEAD_CONTENT = {"meta", "link", "base"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _is_furniture(tag: str, attributes: str, in_article: bool, by_words: bool = True) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if tag in {"html", "body", "main", "article"} and not re.search("comment|repl(?:y|ies)", attributes, re.I):
        return False
    for found in _ATTRIBUTE.finditer(attributes) if attributes and by_words else ():
        value = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", _LAYOUT.sub("", found[1] or found[2] or found[3] or ""))
        for name in value.lower().split() if in_article else [value.lower()]:
            words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
            if words & FURNITURE_WORDS and not (in_article and words - FURNITURE_WORDS - PLACE_WORDS):
                return True
    return False


def page_lines(page: str, by_words: bool = True, enter: bool = False) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, each with whether it stands in an article, and
    gaps of empty lines at the borders of articles and page furniture.

    ``by_words`` tells furniture by its class, id or role as well; with ``enter``, an article
    inside such an element counts all the same."""
    lines: list[tuple[str, bool]] = []
    block: list[str] = []
    open_tags: list[str] = []
    skip_at = None  # depth of the furniture element being skipped
    skip_by_word = False
    gap = [("", False)] * (WINDOW_LINES + 1)
    at, size = 0, len(page)
    lowered = None

    def inside() -> bool:
        return "article" in open_tags or "main" in open_tags

    def end_block() -> None:
        if text := " ".join(entities.unescape("".join(block)).split()):
            lines.append((text, inside()))
        block.clear()

    while at < size:
        found = _TOKEN.search(page, at)
        if skip_at is None:
            block.append(page[at:found.start()] if found else page[at:])
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not found[1]:
            if not found[3].endswith("/"):
                lowered = lowered if lowered is not None else page.lower()
                end = lowered.find("</" + tag, at) if len(lowered) == size else page.find("</" + tag, at)
                at = size if end < 0 else end
            continue
        if tag == "br":
            if skip_at is None:
                block.append(" ")
            continue
        if found[1]:  # a closing tag ends the nearest open element of its name, and those inside
            if skip_at is None and tag not in INLINE:
                end_block()
            if tag in open_tags:
                depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[depth:]
                if skip_at is not None and depth <= skip_at:
                    skip_at = None
                    if tag in BORDERS and not inside():  # adverts and notices amid a text do not end it
                        lines += gap
                    continue
            if skip_at is None and tag in {"article", "main"}:
                lines += gap
            continue
        if tag not in HEAD_CONTENT and "head" in open_tags:  # the end tag of a head may be left out
            depth = open_tags.index("head")
            del open_tags[depth:]
            if skip_at is not None and depth <= skip_at:
                skip_at = None
        if skip_at is None and tag not in INLINE:
            end_block()
        if tag in VOID or found[3].endswith("/"):
            continue
        if tag not in INLINE and "p" in open_tags[-2:]:  # a block ends an unclosed paragraph
            del open_tags[len(open_tags) - 1 - open_tags[::-1].index("p"):]
            if skip_at is not None and len(open_tags) <= skip_at:
                skip_at = None
        if enter and skip_by_word and skip_at is not None and tag in {"article", "main"} and not _is_furniture(tag, found[3], False):
            skip_at = None
        if skip_at is None:
            if _is_furniture(tag, found[3], inside(), by_words):
                end_block()
                skip_at = len(open_tags)
                skip_by_word = not _is_furniture(tag, found[3], inside(), False)
            elif tag in {"article", "main"}:
                lines += gap
        open_tags.append(tag)
    end_block()
    return lines


def main_text(page: str | None) -> str:
    """The main text of a page. An element whose class names page furniture is read after all
    where it holds an article longer than the text outside, or all text of the page."""
    if not page:
        return ""
    text = _richest_run(page_lines(page))
    if re.search("<(?:article|main)", page, re.I):
        text = max(text, _richest_run(page_lines(page, enter=True)), key=len)
    return text or _richest_run(page_lines(page, by_words=False))


def _richest_run(found: list[tuple[str, bool]]) -> str:
    """The blocks of the richest run of text and of all others that hold a paragraph, joined by
    line feeds. Where a page marks its article, text outside does not count."""
    marked = any(inside for _, inside in found)
    lines = [text if inside or not marked else "" for text, inside in found]
    sizes = [len(x) for x in lines] + [0] * WINDOW_LINES
    runs, start, total, window = [(0, 0, 0)], None, 0, 0
    for i, size in enumerate(sizes):
        window += size - (sizes[i - WINDOW_LINES] if i >= WINDOW_LINES else 0)
        if window and start is None:  # surge
            start, total = i, 0
        total += size
        if start is not None and not window:  # dive
            runs.append((total, -start, i))
            start = None
    if start is not None:
        runs.append((total, -start, len(lines)))
    best = max(runs)
    kept = [lines[-first:end] for total, first, end in runs
            if (total, first, end) == best or max(sizes[-first:end], default=0) >= PARAGRAPH_CHARACTERS]
    return "\n".join(x for run in kept for x in run if x)


def extract_text(page: Column) -> Column:
    """The main text of a column of HTML pages."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)
    return texts(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its id, address, main text and the text's length in characters."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
