"""Search requests as logged by the API: dedup, normalise and validate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from irisvec.functions.vectors import bad_element, is_valid_vector, sq_norm

DEFAULT_TOP_K = 10


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; a retried call is logged as an exact copy."""
    return requests.dropDuplicates(["request_id"])


def normalized_mode(col: str = "mode"):
    return F.lower(F.trim(F.col(col)))


def effective_k(col: str = "top_k", default: int = DEFAULT_TOP_K):
    return F.coalesce(F.col(col).cast("int"), F.lit(default))


def query_vector_problem(v, dim: int):
    """Why a client query vector cannot be used, or null when it can."""
    v = F.col(v) if isinstance(v, str) else v
    return (
        F.when(v.isNull(), "null_vector")
        .when(F.size(v) != dim, "wrong_dim")
        .when(bad_element(v), "bad_element")
        .when(sq_norm(v) == 0, "zero_vector")
    )


def vector_requests(requests: DataFrame, dim: int = 512) -> DataFrame:
    """Distinct requests whose own query vector has ``dim`` finite elements and norm above zero."""
    return distinct_requests(requests).where(is_valid_vector("query_vector", dim))


def rejected_vector_requests(requests: DataFrame, dim: int = 512) -> DataFrame:
    """Distinct requests without a usable query vector, with the reason."""
    return (
        distinct_requests(requests)
        .withColumn("reason", query_vector_problem("query_vector", dim))
        .where(F.col("reason").isNotNull())
        .select("request_id", "reason")
    )
