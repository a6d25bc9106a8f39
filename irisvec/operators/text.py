"""Wiki pages to articles to passages.

Every step is a native expression or a grouped aggregate: the latest
revision per page is a ``max_by`` (partial aggregation, so pages with
thousands of revisions cost nothing extra), exact repeated texts are
resolved with ``min_by`` grouped on the text, and chunking explodes a
``sequence`` of chunk numbers and slices the word array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irisvec.functions.text import clean_html, clean_wikitext, html_images, html_main, html_title, is_redirect, words

ARTICLE_COLUMNS = ["article_id", "revision_id", "title", "lang", "url", "revised_at", "wikitext"]


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per article: the latest revised_at, ties by larger revision_id.

    Rows sharing a revision_id are exact copies, so ``max_by`` returns the
    same row however many copies there are; no separate dedup shuffle is
    needed, and partial aggregation keeps one candidate per page and task.
    """
    cols = [c for c in revisions.columns if c != "article_id"]
    best = F.max_by(F.struct(*cols), F.struct("revised_at", "revision_id"))
    return (
        revisions.groupBy("article_id")
        .agg(best.alias("_r"))
        .select("article_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def live_pages(latest: DataFrame) -> DataFrame:
    """Latest revisions that have text and are not redirects."""
    return latest.where(F.col("wikitext").isNotNull() & ~is_redirect("wikitext"))


def extract_articles(latest: DataFrame) -> DataFrame:
    """(article_id, title, lang, text): clean text, no redirects, no empty pages, one page per distinct text."""
    cleaned = live_pages(latest).select(
        "article_id", F.trim(F.col("title")).alias("title"), "lang", clean_wikitext("wikitext").alias("text")
    )
    first = F.min_by(F.struct("article_id", "title", "lang"), F.col("article_id"))
    return (
        cleaned.where(F.col("text") != "")
        .groupBy("text")
        .agg(first.alias("_a"))
        .select("_a.article_id", "_a.title", "_a.lang", "text")
    )


def extraction_counts(latest: DataFrame) -> DataFrame:
    """One row: pages read, redirects, empty after cleaning, repeated texts dropped, articles kept."""
    t = clean_wikitext("wikitext")
    flagged = latest.select(
        F.col("wikitext").isNull().alias("null_text"),
        F.coalesce(is_redirect("wikitext"), F.lit(False)).alias("redirect"),
        t.alias("text"),
    )
    live = flagged.where(~F.col("null_text") & ~F.col("redirect"))
    return flagged.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("redirect")).alias("redirects"),
        F.count_if(F.col("null_text")).alias("null_texts"),
    ).join(
        live.agg(
            F.count_if(F.col("text") == "").alias("empty"),
            (F.count_if(F.col("text") != "") - F.count_distinct(F.when(F.col("text") != "", F.col("text")))).alias(
                "repeated"
            ),
            F.count_distinct(F.when(F.col("text") != "", F.col("text"))).alias("articles"),
        ),
        how="cross",
    )


def chunk_text(articles: DataFrame, size: int = 200, overlap: int = 50, id_stride: int = 100000) -> DataFrame:
    """Overlapping word windows: chunk c holds words [c*(size-overlap), +size).

    Chunks stop at the first one that holds the last word.  passage_id =
    article_id * id_stride + chunk_no.
    """
    step = size - overlap
    w = articles.select("article_id", words("text").alias("_w"))
    n = F.size("_w")
    chunks = F.when(n <= size, F.lit(1)).otherwise(F.lit(1) + F.ceil((n - size) / F.lit(step)).cast("int"))
    exploded = w.where(n > 0).select(
        "article_id", "_w", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk_no")
    )
    piece = F.slice("_w", F.col("chunk_no") * step + 1, size)
    return exploded.select(
        (F.col("article_id") * F.lit(id_stride) + F.col("chunk_no")).alias("passage_id"),
        "article_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.array_join(piece, " ").alias("text"),
        F.size(piece).cast("int").alias("n_words"),
    )


def image_links(latest: DataFrame, listing: DataFrame, prefix: str) -> DataFrame:
    """(article_id, file_name, path, stored) per distinct File link of a live page."""
    names = F.regexp_extract_all(F.col("wikitext"), F.lit(r"\[\[File:(.*?)(?:\||\]\])"), 1)
    links = (
        live_pages(latest)
        .select("article_id", F.explode(names).alias("file_name"))
        .select("article_id", F.trim("file_name").alias("file_name"))
        .distinct()
        .withColumn("path", F.concat(F.lit(prefix), F.col("file_name")))
    )
    stored = listing.select("path").distinct().withColumn("stored", F.lit(True))
    return links.join(stored, on="path", how="left").select(
        "article_id", "file_name", "path", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """Raw web pages to (page_id, url, title, text, images): main text only, one page per distinct text.

    Scripts, styles, navigation and other page chrome are dropped before
    tags are stripped, so markup inside scripts never leaks into the text.
    Pages whose text is empty are dropped; among pages with identical text
    the smallest page_id stays.
    """
    cleaned = pages.select(
        "page_id",
        "url",
        html_title("html").alias("title"),
        clean_html(html_main("html")).alias("text"),
        html_images("html").alias("images"),
    )
    first = F.min_by(F.struct("page_id", "url", "title", "images"), F.col("page_id"))
    return (
        cleaned.where(F.col("text") != "")
        .groupBy("text")
        .agg(first.alias("_p"))
        .select("_p.page_id", "_p.url", "_p.title", "text", "_p.images")
    )
