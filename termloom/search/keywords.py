"""Standard keyword search: a document's score (``doc_rank``) is the sum of its weights for the keywords.

Keywords are matched exactly as typed. A document matches if it contains any of them, even with a
score of 0. Ties are broken by document id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.columns import DEFAULT_COLUMNS, Columns, named, require_columns
from termloom.functions.hashing import token_bucket
from termloom.functions.scores import SCORE_DECIMALS, score_sort_keys, idf
from termloom.functions.text import typed_keywords
from termloom.operators.index import FILE_COLUMNS, WEIGHT_TABLE_COLUMNS, TermIndex
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import number_rows
from termloom.plans.scratch import materialize
from termloom.plans.sizing import is_small_input
from termloom.search.requests import KeywordParser, Requests
from termloom.search.retrieval import Postings, best_hits

DEFAULT_HITS = 5

_DOCUMENT_COLUMNS = ("doc_id", *FILE_COLUMNS)


def match_keywords(
    weights: DataFrame, keywords: Iterable, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Filter a weight table to the tokens in ``keywords``. The predicate is pushed down to Parquet scans."""
    if isinstance(keywords, str):
        raise TypeError("keywords must be a collection of words, not one string")
    require_columns(weights, [columns.token])
    return weights.filter(named(columns.token).isin(list(keywords)))


def rank_documents(
    weights: DataFrame, keywords: Iterable, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Rank all matching documents, returning ``doc_id, doc_name, doc_path, n_matched, doc_rank, position``."""
    return columns.give(
        number_rows(
            _score_documents(weights, keywords, columns),
            [],
            score_sort_keys("doc_rank", *_DOCUMENT_COLUMNS),
        )
    )


def search_documents(
    weights: DataFrame,
    keywords: Iterable,
    k: int = DEFAULT_HITS,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return the top ``k`` documents by descending score as ``position, doc_id, doc_name, doc_path, doc_rank``."""
    sort_keys = score_sort_keys("doc_rank", *_DOCUMENT_COLUMNS)
    top_docs = _score_documents(weights, keywords, columns).orderBy(*sort_keys).limit(k)
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return columns.give(
        top_docs.select(position.alias("position"), *_DOCUMENT_COLUMNS, "doc_rank")
    )


def search_weights(
    weights: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    columns: Columns = DEFAULT_COLUMNS,
    *,
    round_ranks: bool = False,
    keyed: bool = False,
) -> DataFrame:
    """Run a batch of queries against any weight table, using its weights as is.

    Documents are identified by id, name and path, using null-safe equality. Duplicate rows are summed and
    null weights are ignored. Returns ``query_id, position, doc_id, doc_name, doc_path, doc_rank``.

    :param round_ranks: round scores to six decimal places, which is useful for weights entered as decimals.
    :param keyed: whether the table has one row per id and token, and one name and path per id, as produced
        by ``build_index``. If so, only ids are ranked, and names and paths are joined to the hits afterwards.
    """
    rows = columns.take(weights, *WEIGHT_TABLE_COLUMNS)
    requests = Requests.of_queries(columns.take(queries, "query_id", "query_text"))
    matches = lookup_join(rows, requests.tokens(), "token", "left_semi")
    if not keyed:
        by_document = matches.groupBy(
            "token", F.struct(*_DOCUMENT_COLUMNS).alias("doc_id")
        )
        matches = by_document.agg(F.sum("tf_idf").alias("tf_idf"))
    postings = materialize(matches.withColumnRenamed("tf_idf", "weight"))
    scores = Postings(postings).contenders(
        requests.terms().withColumn("depth", F.lit(k))
    )
    if round_ranks:
        scores = scores.withColumn("doc_rank", F.round("doc_rank", SCORE_DECIMALS))
    hits = best_hits(scores, k)
    if keyed:
        hits = lookup_join(
            hits, postings.select(*_DOCUMENT_COLUMNS).distinct(), "doc_id"
        )
    else:
        hits = hits.select("request", "position", "doc_id.*", "doc_rank")
    return columns.give(
        requests.deliver(hits).select(
            "query_id", "position", *_DOCUMENT_COLUMNS, "doc_rank"
        )
    )


class Searcher:
    """Runs any number of query batches against one index."""

    def __init__(self, index: TermIndex):
        self.index = index
        self.postings = self._as_postings(index.counts())

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_HITS,
        columns: Columns = DEFAULT_COLUMNS,
        *,
        show: Sequence[str] = (),
        parse: KeywordParser = typed_keywords,
        quality: float = 1.0,
    ) -> DataFrame:
        """Return hits for ``query_id, query_text`` rows as ``query_id, position, doc_id``, ``show``, ``doc_rank``.

        :param show: columns stored in the index to include with each hit.
        :param parse: function that parses query text into keywords, such as ``normalised_keywords``.
        :param quality: values below 1 enable approximate search, which reads less data. Each hit has at least
            this fraction of the best possible score for its position. Reported scores are always exact.
        """
        requests = Requests.of_queries(
            columns.take(queries, "query_id", "query_text"), parse
        )
        hits = self._postings_for(requests).best(requests.terms(), k, quality=quality)
        if show:
            hits = lookup_join(
                hits, self.index.documents.select("doc_id", *show), "doc_id"
            )
        return columns.give(
            requests.deliver(hits).select(
                "query_id", "position", "doc_id", *show, "doc_rank"
            )
        )

    def _postings_for(self, requests: Requests) -> Postings:
        """Return postings, pruned to the keywords' buckets if an inverted index exists.

        Large pruned inputs are repartitioned by document to spread long posting lists across tasks.
        """
        if self.index.inverted is None:
            return self.postings
        buckets = requests.terms().agg(F.collect_set(token_bucket("token"))).first()[0]
        pruned = self.index.inverted.filter(
            f"bucket IN ({', '.join(map(str, [-1, *buckets]))})"
        )
        return self._as_postings(
            pruned
            if is_small_input(pruned)
            else materialize(pruned.repartition("doc_id"))
        )

    def _as_postings(self, counts: DataFrame) -> Postings:
        weights = counts.withColumnRenamed("tf", "weight")
        return Postings(
            weights,
            factor=idf(self.index.n_docs, F.col("df")),
            frequencies=self.index.frequencies,
        )


def _score_documents(
    weights: DataFrame, keywords: Iterable, columns: Columns
) -> DataFrame:
    matches = match_keywords(columns.take(weights, *WEIGHT_TABLE_COLUMNS), keywords)
    n_matched = F.size(F.collect_set("token")).cast("long")
    return matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        n_matched.alias("n_matched"), F.sum("tf_idf").alias("doc_rank")
    )
