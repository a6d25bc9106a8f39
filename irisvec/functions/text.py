"""Text expressions: wiki-markup cleaning, words and tokens.

All are built-in regex functions, except that nested templates are taken
out by a scan in Arrow batches: no regular expression counts braces.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from irisvec.session import ensure_worker_imports

TEMPLATE_MARK = re.compile(r"\{\{|\}\}")

# HTML entities decoded in cleaned text (&nbsp; becomes a plain space); &amp; last, so it is decoded once.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]

WHITESPACE = r"(?U)\s+"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_redirect(text) -> Column:
    return F.upper(_c(text)).startswith("#REDIRECT")


def cut_templates(text: str) -> str:
    """``text`` without its {{templates}}, however long or deeply nested; unpaired braces stay."""
    opened: list[int] = []
    closed: list[tuple[int, int]] = []
    for mark in TEMPLATE_MARK.finditer(text):
        if mark[0] == "{{":
            opened.append(mark.start())
        elif opened:
            start = opened.pop()
            while closed and closed[-1][0] > start:  # inside this one
                closed.pop()
            closed.append((start, mark.end()))
    kept, at = [], 0
    for start, end in closed:
        kept.append(text[at:start])
        at = end
    return "".join(kept) + text[at:]


def without_templates(text) -> Column:
    """``cut_templates`` over a column; null stays null."""
    ensure_worker_imports(SparkSession.active())

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(cut_templates, na_action="ignore")

    return cut(_c(text))


def clean_wikitext(text) -> Column:
    """Wiki markup to plain text.

    In order: drop comments, <ref> notes, templates (nested too), tables,
    File and Category links; keep link labels; drop bold/italic quote
    runs; turn heading lines into their text; decode common entities;
    collapse whitespace and trim.
    """
    t = _c(text)
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"(?is)<ref(\s[^>]*)?/>", "")
    t = F.regexp_replace(t, r"(?is)<ref(\s[^>]*)?>.*?</ref>", "")
    t = without_templates(t)
    t = F.regexp_replace(t, r"(?s)\{\|.*?\|\}", "")
    t = F.regexp_replace(t, r"(?i)\[\[\s*(?:File|Category):(?:[^\[\]]++|\[\[[^\[\]]*+\]\])*+\]\]", "")
    t = F.regexp_replace(t, r"\[\[[^\[\]|]*\|([^\[\]]*)\]\]", "$1")
    t = F.regexp_replace(t, r"\[\[([^\[\]|]*)\]\]", "$1")
    t = F.regexp_replace(t, r"'{2,}", "")
    t = F.regexp_replace(t, r"(?m)^[ \t]*=+[ \t]*(.*?)[ \t]*=+[ \t]*$", "$1")
    for ent, ch in ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    t = F.regexp_replace(t, WHITESPACE, " ")
    return F.trim(t)


def words(text) -> Column:
    """Maximal runs of non-whitespace characters."""
    return F.filter(F.split(_c(text), WHITESPACE), lambda w: w != "")


def tokens(text) -> Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(_c(text)), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


# Page parts that never hold article text: code, styling, comments and site chrome.
HTML_DROP_BLOCKS = ["script", "style", "noscript", "nav", "aside", "header", "footer", "form"]


def html_main(html) -> Column:
    """The page's <article> element when it has one (to the end of the page if unclosed), else its <body>."""
    h = _c(html)
    article = F.regexp_extract(h, r"(?is)<article\b[^>]*>(.*?)(?:</article>|$)", 1)
    body = F.regexp_extract(h, r"(?is)<body\b[^>]*>(.*?)(?:</body>|$)", 1)
    return F.when(article != "", article).when(body != "", body).otherwise(h)


def clean_html(fragment) -> Column:
    """HTML to plain text: drop comments and non-text blocks, strip tags, decode entities, collapse whitespace."""
    t = F.regexp_replace(_c(fragment), r"(?s)<!--.*?-->", " ")
    for tag in HTML_DROP_BLOCKS:
        t = F.regexp_replace(t, rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>", " ")
    t = F.regexp_replace(t, r"<[^>]*>", " ")
    for ent, ch in ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    t = F.regexp_replace(t, WHITESPACE, " ")
    return F.trim(t)


def html_title(html) -> Column:
    t = F.regexp_extract(_c(html), r"(?is)<title\b[^>]*>(.*?)</title>", 1)
    return clean_html(t)


def html_images(html) -> Column:
    """Every <img> source of the page, in page order."""
    return F.regexp_extract_all(_c(html), F.lit(r"(?is)<img\b[^>]*?\bsrc\s*=\s*[\"']([^\"']+)[\"']"), 1)
