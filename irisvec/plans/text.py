"""Text jobs: wiki revisions to articles, passages, keyword search and prompt context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from irisvec.operators import bm25 as bm
from irisvec.operators import text as tx
from irisvec.operators.requests import distinct_requests, normalized_mode
from irisvec.functions.text import tokens, words
from irisvec.plans.ingest_log import IMAGE_PREFIX
from irisvec.plans.report import write_report
from irisvec.session import checkpoint_root, new_work_dir
from irisvec.sources.tables import read_table

CHUNK_WORDS = 200
CHUNK_OVERLAP = 50
CONTEXT_BUDGET_WORDS = 1000
# The reference SQL has no loop, so it clears templates nested this deep; the job itself has no limit.
SQL_TEMPLATE_DEPTH = 8


def latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of each wiki page."""
    return tx.latest_revisions(read_table(spark, tables_dir, "wiki_articles")).select(*tx.ARTICLE_COLUMNS)


LATEST_REVISIONS_SQL = """SELECT article_id, revision_id, title, lang, url, revised_at, wikitext FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM wiki_articles)) WHERE rn = 1"""


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.extract_articles(tx.latest_revisions(read_table(spark, tables_dir, "wiki_articles")))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean article text of the latest revisions; the table and a count report are written."""
    latest = tx.latest_revisions(read_table(spark, tables_dir, "wiki_articles"))
    work = new_work_dir(spark, "extract_articles")
    tx.extract_articles(latest).write.mode("overwrite").parquet(f"{work}/articles")
    counts = tx.extraction_counts(latest).collect()[0].asDict()
    write_report(spark, counts, f"{work}/report")
    return spark.read.parquet(f"{work}/articles")


def _clean_sql(col: str) -> str:
    t = f"regexp_replace({col}, '<!--(?s:.*?)-->', '', 'g')"
    t = f"regexp_replace({t}, '(?i)<ref(\\s[^>]*)?/>', '', 'g')"
    t = f"regexp_replace({t}, '(?is)<ref(\\s[^>]*)?>.*?</ref>', '', 'g')"
    for _ in range(SQL_TEMPLATE_DEPTH):
        t = f"regexp_replace({t}, '\\{{\\{{[^{{}}]*\\}}\\}}', '', 'g')"
    t = f"regexp_replace({t}, '(?s)\\{{\\|.*?\\|\\}}', '', 'g')"
    t = f"regexp_replace({t}, '(?i)\\[\\[\\s*(?:File|Category):(?:[^\\[\\]]|\\[\\[[^\\[\\]]*\\]\\])*\\]\\]', '', 'g')"
    t = f"regexp_replace({t}, '\\[\\[[^\\[\\]|]*\\|([^\\[\\]]*)\\]\\]', '\\1', 'g')"
    t = f"regexp_replace({t}, '\\[\\[([^\\[\\]|]*)\\]\\]', '\\1', 'g')"
    t = f"regexp_replace({t}, '''{{2,}}', '', 'g')"
    t = f"regexp_replace({t}, '(?m)^[ \\t]*=+[ \\t]*(.*?)[ \\t]*=+[ \\t]*$', '\\1', 'g')"
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " "), ("&amp;", "&")]:
        t = f"replace({t}, '{ent}', '{ch}')"
    t = f"regexp_replace({t}, '\\s+', ' ', 'g')"
    return f"trim({t})"


ARTICLES_CTE = f"""lr AS ({LATEST_REVISIONS_SQL}),
cl AS (SELECT article_id, trim(title) AS title, lang, {_clean_sql('wikitext')} AS text FROM lr
  WHERE wikitext IS NOT NULL AND NOT starts_with(upper(wikitext), '#REDIRECT')),
art AS (SELECT article_id, title, lang, text FROM (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY article_id) AS rn FROM cl WHERE text <> '') WHERE rn = 1)"""

EXTRACT_ARTICLES_SQL = f"WITH {ARTICLES_CTE} SELECT article_id, title, lang, text FROM art"


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.chunk_text(articles(spark, tables_dir), CHUNK_WORDS, CHUNK_OVERLAP)


def staged_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages computed once and checkpointed, for jobs that read them several times."""
    checkpoint_root(spark)
    return passages(spark, tables_dir).checkpoint(eager=True)


def chunk_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200-word passages with 50 words of overlap and stable ids."""
    return passages(spark, tables_dir)


PASSAGES_CTE = f"""{ARTICLES_CTE},
wd AS (SELECT article_id, list_filter(regexp_split_to_array(text, '\\s+'), lambda w: w <> '') AS w FROM art),
nc AS (SELECT article_id, w, CASE WHEN len(w) <= 200 THEN 1 ELSE 1 + ceil((len(w) - 200) / 150.0)::INT END AS n FROM wd WHERE len(w) > 0),
ps AS (SELECT article_id * 100000 + c AS passage_id, article_id, c::INTEGER AS chunk_no,
  array_to_string(w[c * 150 + 1 : c * 150 + 200], ' ') AS text, len(w[c * 150 + 1 : c * 150 + 200])::INTEGER AS n_words
  FROM nc, range(0, n) t(c))"""

CHUNK_TEXT_SQL = f"WITH {PASSAGES_CTE} SELECT passage_id, article_id, chunk_no, text, n_words FROM ps"


def article_image_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files shown by each article, linked to stored image files by exact path."""
    latest = tx.latest_revisions(read_table(spark, tables_dir, "wiki_articles"))
    return tx.image_links(latest, read_table(spark, tables_dir, "image_files"), IMAGE_PREFIX)


ARTICLE_IMAGE_LINKS_SQL = f"""WITH lr AS ({LATEST_REVISIONS_SQL}),
l AS (SELECT DISTINCT article_id, trim(unnest(regexp_extract_all(wikitext, '\\[\\[File:(.*?)(?:\\||\\]\\])', 1))) AS file_name
  FROM lr WHERE wikitext IS NOT NULL AND NOT starts_with(upper(wikitext), '#REDIRECT'))
SELECT article_id, file_name, 's3a://media-lake/images/' || file_name AS path,
  EXISTS (SELECT 1 FROM image_files f WHERE f.path = 's3a://media-lake/images/' || l.file_name) AS stored FROM l"""


def keyword_queries(requests: DataFrame) -> DataFrame:
    """Distinct text or both-mode requests whose text has a token."""
    return (
        distinct_requests(requests)
        .where(normalized_mode().isin("text", "both"))
        .where(F.coalesce(F.size(tokens("query_text")) > 0, F.lit(False)))
        .select("request_id", "query_text")
    )


def keyword_hits(spark: SparkSession, tables_dir: str, k: int = 10, ps: DataFrame | None = None) -> DataFrame:
    ps = ps if ps is not None else staged_passages(spark, tables_dir)
    queries = keyword_queries(read_table(spark, tables_dir, "search_requests"))
    return bm.best_passages(ps, queries, k, query_key="request_id")


def bm25_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword top-10 passages per text request, by BM25."""
    return keyword_hits(spark, tables_dir).select("request_id", "passage_id", "score", "rank")


_TOK = "list_filter(regexp_split_to_array(lower({x}), '[^\\p{{L}}\\p{{Nd}}]+'), lambda w: w <> '')"

BM25_CTE = f"""{PASSAGES_CTE},
pt AS (SELECT passage_id, {_TOK.format(x='text')} AS t FROM ps),
st AS (SELECT count(*)::DOUBLE AS n, avg(len(t)) AS avgdl FROM pt),
tf AS (SELECT passage_id, term, count(*) AS tf FROM (SELECT passage_id, unnest(t) AS term FROM pt) GROUP BY ALL),
dl AS (SELECT passage_id, len(t) AS dl FROM pt),
dfr AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
rq AS (SELECT DISTINCT ON (request_id) * FROM search_requests ORDER BY request_id),
qt AS (SELECT DISTINCT request_id, unnest({_TOK.format(x='query_text')}) AS term FROM rq
  WHERE lower(trim(mode)) IN ('text', 'both')),
sc AS (SELECT qt.request_id, tf.passage_id,
  sum(ln(1 + (st.n - dfr.df + 0.5) / (dfr.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * dl.dl / st.avgdl))) AS score
  FROM qt JOIN tf USING (term) JOIN dfr USING (term) JOIN dl USING (passage_id), st GROUP BY ALL),
bm AS (SELECT * FROM (SELECT request_id, passage_id, score,
  row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, passage_id) AS rank FROM sc WHERE score > 0) WHERE rank <= 10)"""

BM25_SEARCH_SQL = f"WITH {BM25_CTE} SELECT request_id, passage_id, score, rank::INTEGER AS rank FROM bm"


def build_context(hits: DataFrame, passages_df: DataFrame, budget: int = CONTEXT_BUDGET_WORDS) -> DataFrame:
    """One context per request: passages in rank order while the running word count fits the budget.

    Rank 1 is always taken; the first passage that would overflow ends
    the context.  Texts are joined by a blank line; only those of passages
    within the budget are read.
    """
    joined = hits.select("request_id", "passage_id", "rank").join(passages_df.select("passage_id", "n_words"), on="passage_id")
    w = Window.partitionBy("request_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = joined.withColumn("_run", F.sum("n_words").over(w)).where(
        (F.col("rank") == 1) | (F.col("_run") <= budget)
    )
    taken = taken.join(passages_df.select("passage_id", "text"), on="passage_id")
    parts = F.array_sort(F.collect_list(F.struct("rank", "text")))
    return taken.groupBy("request_id").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "\n\n").alias("context"),
        F.count(F.lit(1)).cast("int").alias("passages"),
        F.sum("n_words").cast("int").alias("words"),
    )


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ranked, word-budgeted context text per request from its keyword hits."""
    ps = staged_passages(spark, tables_dir)
    return build_context(keyword_hits(spark, tables_dir, ps=ps), ps)


ASSEMBLE_CONTEXT_SQL = f"""WITH {BM25_CTE},
j AS (SELECT bm.request_id, bm.rank, ps.text, ps.n_words,
  sum(ps.n_words) OVER (PARTITION BY bm.request_id ORDER BY bm.rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM bm JOIN ps USING (passage_id))
SELECT request_id, string_agg(text, chr(10) || chr(10) ORDER BY rank) AS context, count(*)::INTEGER AS passages,
  sum(n_words)::INTEGER AS words FROM j WHERE rank = 1 OR run <= 1000 GROUP BY request_id"""


def images_for_hits(hits: DataFrame, passages_df: DataFrame, links: DataFrame) -> DataFrame:
    """Stored images of the hit passages' articles: best hit rank per (request, image) and its article."""
    h = hits.join(passages_df.select("passage_id", "article_id"), on="passage_id").select(
        "request_id", "article_id", "rank"
    )
    stored = links.where(F.col("stored")).select("article_id", "path")
    best = F.min_by(F.struct("rank", "article_id"), F.struct("rank", "article_id"))
    return (
        h.join(stored, on="article_id")
        .groupBy("request_id", "path")
        .agg(best.alias("_b"))
        .select("request_id", "path", F.col("_b.rank").cast("int").alias("best_rank"), F.col("_b.article_id").alias("article_id"))
    )


def attach_article_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images of each request's hit articles, for multimodal answers."""
    ps = staged_passages(spark, tables_dir)
    return images_for_hits(keyword_hits(spark, tables_dir, ps=ps), ps, article_image_links(spark, tables_dir))


ATTACH_ARTICLE_IMAGES_SQL = f"""WITH {BM25_CTE},
links AS ({ARTICLE_IMAGE_LINKS_SQL.replace('WITH lr AS', 'WITH lr2 AS').replace('FROM lr ', 'FROM lr2 ')}),
h AS (SELECT bm.request_id, ps.article_id, bm.rank FROM bm JOIN ps USING (passage_id)),
j AS (SELECT h.request_id, links.path, h.rank, h.article_id FROM h JOIN links USING (article_id) WHERE links.stored)
SELECT request_id, path, min(rank)::INTEGER AS best_rank, arg_min(article_id, rank * 1e12 + article_id) AS article_id FROM j GROUP BY ALL"""


def synthetic_pairs(spark: SparkSession, tables_dir: str, negatives: int = 3, test_share: int = 10) -> DataFrame:
    """(query, positive passage, hard negatives from other articles, split) for fine-tuning.

    The query is the passage's first sentence; negatives are the best BM25
    passages of other articles for it; the split is a hash of the article
    so an article never straddles train and test.
    """
    ps = staged_passages(spark, tables_dir)
    q = (
        ps.select("passage_id", "article_id", "text")
        .where(F.instr("text", ".") > 0)
        .select(
            "passage_id",
            "article_id",
            F.trim(F.expr("substring(text, 1, instr(text, '.'))")).alias("query"),
        )
    )
    q = q.where(F.size(words("query")) >= 3)
    asked = q.select(F.col("passage_id").alias("query_id"), "article_id", F.col("query").alias("query_text"))
    top = bm.best_passages(ps, asked, negatives, own="article_id")
    neg = top.groupBy("query_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "passage_id"))), lambda s: s["passage_id"]).alias("negatives")
    )
    split = F.when(F.pmod(F.xxhash64("article_id"), F.lit(test_share)) == 0, "test").otherwise("train")
    return q.join(neg, q.passage_id == neg.query_id, "left").select(
        "passage_id",
        "query",
        F.coalesce(F.col("negatives"), F.array().cast("array<bigint>")).alias("negatives"),
        split.alias("split"),
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web pages to main text, title and image links; empty and repeated texts dropped."""
    return tx.extract_pages(read_table(spark, tables_dir, "pages"))


def _html_clean_sql(col: str) -> str:
    t = f"regexp_replace({col}, '(?s)<!--.*?-->', ' ', 'g')"
    for tag in ["script", "style", "noscript", "nav", "aside", "header", "footer", "form"]:
        t = f"regexp_replace({t}, '(?is)<{tag}\\b[^>]*>.*?</{tag}\\s*>', ' ', 'g')"
    t = f"regexp_replace({t}, '<[^>]*>', ' ', 'g')"
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " "), ("&amp;", "&")]:
        t = f"replace({t}, '{ent}', '{ch}')"
    return f"trim(regexp_replace({t}, '\\s+', ' ', 'g'))"


EXTRACT_PAGES_SQL = f"""WITH m AS (SELECT page_id, url, html,
  regexp_extract(html, '(?is)<article\\b[^>]*>(.*?)(?:</article>|$)', 1) AS art,
  regexp_extract(html, '(?is)<body\\b[^>]*>(.*?)(?:</body>|$)', 1) AS body FROM pages),
c AS (SELECT page_id, url,
  {_html_clean_sql("regexp_extract(html, '(?is)<title\\b[^>]*>(.*?)</title>', 1)")} AS title,
  {_html_clean_sql("CASE WHEN art <> '' THEN art WHEN body <> '' THEN body ELSE html END")} AS text,
  regexp_extract_all(html, '(?is)<img\\b[^>]*?\\bsrc\\s*=\\s*["'']([^"'']+)["'']', 1) AS images FROM m)
SELECT page_id, url, title, text, images FROM (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY page_id) AS rn FROM c WHERE text <> '') WHERE rn = 1"""
