"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes the session, the documents that its predecessor kept and
the folder of tables, and returns a DataFrame. All but the last return
the columns of ``documents``. Between stages the documents are written as
Parquet, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from irisvec.llm.common import staged
from irisvec.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; null and empty texts stay."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in the texts; every document stays."""
    return secrets.redact_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and whether decoding them gives the text again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    tokens = bpe.decode(bpe.encode(docs.select("doc_id", "text"), ranks), ranks)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.select("doc_id", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
