"""Request deduplication, so that each distinct search is evaluated only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.columns import DEFAULT_COLUMNS, Columns
from termloom.functions.text import typed_keywords
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize

KeywordParser = Callable[[Column], Column]


@dataclass(frozen=True)
class Requests:
    """Deduplicated search requests and their requesters, which may be queries, documents or users.

    :param questions: one row per distinct request, with a ``request`` id and the columns that define it.
    :param askers: mapping from each requester's key to its ``request`` id.
    """

    questions: DataFrame
    askers: DataFrame

    @classmethod
    def of(cls, requesters: DataFrame, key: str) -> Requests:
        """Deduplicate requests on all columns except ``key``. Duplicate rows count once."""
        keyed_requests = requesters.select(
            key,
            F.struct(*(name for name in requesters.columns if name != key)).alias(
                "question"
            ),
        )
        distinct_requests = keyed_requests.select("question").distinct()
        requests_with_ids = materialize(
            distinct_requests.withColumn("request", F.monotonically_increasing_id())
        )
        key_to_request = lookup_join(
            keyed_requests.distinct(), requests_with_ids, "question"
        ).select(key, "request")
        return cls(requests_with_ids.select("request", "question.*"), key_to_request)

    @classmethod
    def of_queries(
        cls, queries: DataFrame, parser: KeywordParser = typed_keywords
    ) -> Requests:
        """Deduplicate ``query_id, query_text`` rows into requests by their parsed ``keywords``."""
        query_texts = DEFAULT_COLUMNS.take(queries, "query_id", "query_text")
        return cls.of(
            query_texts.select(
                "query_id", parser(F.col("query_text")).alias("keywords")
            ),
            "query_id",
        )

    def terms(self, *extra_columns: str) -> DataFrame:
        """Explode ``keywords`` into one row per request and keyword: ``request``, the ``extra_columns``, ``token``."""
        return self.questions.select(
            "request", *extra_columns, F.explode("keywords").alias("token")
        )

    def tokens(self) -> DataFrame:
        """Return the distinct ``token`` values across all requests."""
        return self.terms().select("token").distinct()

    def deliver(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join each request's results back to all its requesters. Expects few result rows per request."""
        return lookup_join(self.askers, results, "request", how).drop("request")


def query_keywords(queries: DataFrame, columns: Columns = DEFAULT_COLUMNS) -> DataFrame:
    """Return one row per query and distinct ``keyword`` as typed. Null and blank queries produce no rows."""
    query_texts = columns.take(queries, "query_id", "query_text").distinct()
    return columns.give(
        query_texts.select(
            "query_id", F.explode(typed_keywords(F.col("query_text"))).alias("keyword")
        )
    )
