"""Term weighting and keyword search over large text collections, on Spark."""

from termloom.columns import Columns
from termloom.functions.text import TextRules
from termloom.operators.index import (
    TermIndex,
    Vocabulary,
    build_index,
    index_corpus,
    load_index,
    order_index,
    store_index,
)
from termloom.operators.preparation import prepare_words
from termloom.operators.weighting import assign_doc_ids, tf_idf
from termloom.plans.scratch import scratch_scope
from termloom.search.keywords import (
    Searcher,
    rank_documents,
    search_documents,
    search_weights,
)
from termloom.session import start_session
from termloom.sources.text_directory import read_text_directory

__all__ = [
    "Columns",
    "Searcher",
    "TermIndex",
    "TextRules",
    "Vocabulary",
    "assign_doc_ids",
    "build_index",
    "index_corpus",
    "load_index",
    "order_index",
    "prepare_words",
    "rank_documents",
    "read_text_directory",
    "scratch_scope",
    "search_documents",
    "search_weights",
    "start_session",
    "store_index",
    "tf_idf",
]
