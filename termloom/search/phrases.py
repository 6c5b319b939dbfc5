"""Phrase search: find documents that contain a query's words consecutively and in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import bigrams
from termloom.functions.scores import idf
from termloom.functions.text import STANDARD_RULES, TextRules, standard_words
from termloom.operators.preparation import prepare_words
from termloom.plans.joins import join_many_to_many, lookup_join
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.search.keywords import DEFAULT_HITS
from termloom.search.requests import Requests
from termloom.search.retrieval import best_hits


def search_phrases(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Search for each query as a single phrase, returning ``query_id, position, doc_id, occurrences, doc_rank``.

    Queries and documents get the same preprocessing, so line breaks and stop words do not break a phrase.
    A phrase is scored like a single term: its occurrence count times its inverse document frequency.
    """
    tokenized = prepare_words(corpus.select("doc_id", "raw_text"), rules)
    documents, metrics = store_with_metrics(
        tokenized.select("doc_id", "words"), n_docs="count(*)"
    )
    requests = Requests.of_queries(queries, lambda text: standard_words(text, rules))
    occurrences = materialize(
        lookup_join(
            _candidate_start_positions(documents, requests.questions),
            documents,
            "doc_id",
        )
        .filter(
            "CASE WHEN start >= 1 THEN slice(words, start, size(keywords)) = keywords END"
        )
        .groupBy("request", "doc_id")
        .agg(F.count("*").alias("occurrences"))
    )
    doc_freqs = occurrences.groupBy("request").agg(F.count("*").alias("df"))
    doc_rank = F.col("occurrences") * idf(metrics["n_docs"], F.col("df"))
    scores = (
        lookup_join(occurrences, doc_freqs, "request")
        .withColumn("doc_rank", doc_rank)
        .drop("df")
    )
    return requests.deliver(best_hits(scores, k))


def _candidate_start_positions(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find candidate start positions for each phrase, anchored on its rarest bigram or its only word."""
    words = F.col("keywords")
    ngrams = F.when(F.size(words) == 1, words).otherwise(bigrams(words))
    phrase_ngrams = phrases.select(
        "request", F.posexplode(ngrams).alias("offset", "piece")
    )
    doc_ngrams = documents.select(
        "doc_id", F.posexplode("words").alias("place", "piece")
    ).unionByName(
        documents.select(
            "doc_id", F.posexplode(bigrams(F.col("words"))).alias("place", "piece")
        )
    )
    ngram_positions = materialize(
        lookup_join(
            doc_ngrams, phrase_ngrams.select("piece").distinct(), "piece", "left_semi"
        )
    )
    ngram_counts = lookup_join(
        phrase_ngrams, ngram_positions.groupBy("piece").count(), "piece", "left"
    )
    anchors = top_k_per_group(
        ngram_counts, ["request"], [F.asc_nulls_first("count"), "offset"], 1
    ).filter("count > 0")
    anchored_phrases = materialize(
        anchors.join(phrases, "request").select(
            "request", "keywords", "piece", "offset"
        )
    )
    start_positions = join_many_to_many(
        anchored_phrases, ngram_positions, "piece"
    ).withColumn("start", F.expr("place - offset + 1"))
    return start_positions.select("request", "keywords", "doc_id", "start")
