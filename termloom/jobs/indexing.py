"""Jobs that build, store, export and update indexes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import CONTRACTIONS, TextRules
from termloom.jobs.inputs import read_articles, build_song_index, read_songs
from termloom.operators import index as indexing
from termloom.operators.changes import CorpusStore, IndexStore
from termloom.operators.exports import (
    build_posting_blocks,
    publish_vectors,
    prune_weights,
    build_vector_entries,
)
from termloom.operators.index import (
    FILE_COLUMNS,
    count_terms,
    load_index,
    merge_indexes,
    store_index,
)
from termloom.operators.stop_lists import tf_idf_with_stop_lists
from termloom.operators.subcorpora import publish_subcorpora
from termloom.plans.scratch import materialize
from termloom.sources.snapshots import SnapshotStore
from termloom.sources.tables import output_folder, read_table

# The standard contractions and "'d", with a straight or a curly apostrophe.
TYPOGRAPHIC_RULES = TextRules(
    contractions=tuple(
        pattern.replace("'", "['’]") for pattern in (*CONTRACTIONS, r"\w+'d")
    ),
    apostrophes="'’",
)

SECOND_BATCH_START = datetime(2025, 3, 15, tzinfo=UTC)

_WEIGHT_COLUMNS = ("token", "tf", "df", "tf_idf")


def order_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song weight table ordered by song, then by descending weight."""
    return indexing.order_index(indexing.build_index(read_songs(spark, data_dir)))


def build_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the song index, replacing any previous version, and return its ordered weight table."""
    return indexing.publish_weight_table(
        read_songs(spark, data_dir), output_folder(spark, output)
    )


def build_index_custom_rules(
    spark: SparkSession, data_dir: str, rules: TextRules = TYPOGRAPHIC_RULES
) -> DataFrame:
    """Compute song weights using custom contraction patterns and per-language stop word lists."""
    return tf_idf_with_stop_lists(
        read_songs(spark, data_dir), read_table(spark, data_dir, "stop_lists"), rules
    ).select("doc_id", *_WEIGHT_COLUMNS)


def index_per_artist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one index per artist, each weighted as a separate corpus."""
    index = build_song_index(spark, data_dir, "artist_id", *FILE_COLUMNS)
    weights = publish_subcorpora(index, "artist_id", output_folder(spark, output))
    return weights.select(
        "artist_id", "doc_id", "token", "tf", "df", "n_docs", "tf_idf"
    )


def document_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a vocabulary with term ids and one sparse vector per song, and return the vector entries."""
    index = build_song_index(spark, data_dir)
    return build_vector_entries(
        index, publish_vectors(index, output_folder(spark, output)).table("vocabulary")
    )


def posting_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each term's posting list of songs in sorted blocks, for a lookup service."""
    store = SnapshotStore(spark, output_folder(spark, output))
    return store.publish(
        blocks=build_posting_blocks(build_song_index(spark, data_dir))
    ).table("blocks")


def prune_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a pruned song weight table, dropping entries far below their term's top weights."""
    weights = prune_weights(
        build_song_index(spark, data_dir, *FILE_COLUMNS), *FILE_COLUMNS
    )
    return (
        SnapshotStore(spark, output_folder(spark, output))
        .publish(weights=weights)
        .table("weights")
    )


def apply_file_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored songs, and quarantine changes with an invalid op."""
    store = CorpusStore(spark, output_folder(spark, output))
    store.create(read_songs(spark, data_dir))
    store.merge(read_table(spark, data_dir, "song_changes"))
    return store.documents()


def refresh_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_at: datetime = SECOND_BATCH_START,
) -> DataFrame:
    """Incrementally update the stored song index in two batches: changes received before ``cut_at``, then the rest."""
    store = IndexStore(spark, output_folder(spark, output))
    store.create(read_songs(spark, data_dir))
    changes = read_table(spark, data_dir, "song_changes")
    store.merge(changes.filter(F.col("received_at") < cut_at))
    store.merge(changes.filter(F.col("received_at") >= cut_at))
    return store.index().weights().select("doc_id", *_WEIGHT_COLUMNS)


def weigh_new_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for incoming documents using the stored song vocabulary, without updating it."""
    path = output_folder(spark, output)
    store_index(read_songs(spark, data_dir), path)
    upserts = (
        read_table(spark, data_dir, "song_changes")
        .filter("op = 'put'")
        .select("change_id", "doc_id", "raw_text")
        .distinct()
    )
    counts = materialize(count_terms(upserts, ["change_id"])).select(
        "change_id", "doc_id", F.inline("terms")
    )
    return (
        load_index(spark, path)
        .vocabulary.weigh(counts)
        .select("change_id", "doc_id", *_WEIGHT_COLUMNS)
    )


def merge_corpus_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index songs and articles separately, then publish a merged index with weights comparable across both."""
    path = output_folder(spark, output)
    indexes_by_corpus = {
        "songs": store_index(read_songs(spark, data_dir), f"{path}/songs"),
        "documents": store_index(read_articles(spark, data_dir), f"{path}/documents"),
    }
    return (
        merge_indexes(indexes_by_corpus)
        .save(f"{path}/merged")
        .weights()
        .select("doc_id.*", *_WEIGHT_COLUMNS)
    )
