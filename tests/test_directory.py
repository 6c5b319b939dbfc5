"""Tests for text directory ingestion and the CLI."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termloom import Columns, TextRules, cli, read_text_directory
from termloom.jobs import directory
from termloom.sources.filesystem import Folder
from termloom.sources.snapshots import Draft, SnapshotStore
from tests import plain
from tests.support import assert_rows_equal, collect_rows, running, wait_until


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def songs_folder(tmp_path):
    source_dir = tmp_path / "songs"
    source_dir.mkdir()
    texts = {
        "ballad": "love " * 17,
        "encore": "Love, love, love forever!",
        "a": "sea",
        "b": "sky",
        "c": "road",
        "d": "sea",
    }
    for name, text in texts.items():
        (source_dir / f"{name}.txt").write_text(text)
    return source_dir


def test_reads_every_regular_file_verbatim(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("termloom.sources.text_directory.FILES_PER_PAGE", 3)
    source_dir = tmp_path / "odd [name] 100%"
    (source_dir / "sub").mkdir(parents=True)
    (source_dir / "sub" / "nested.txt").write_text("not a document")
    texts = {
        "a b.txt": "one\r\ntwo\n",
        "p+q%20.md": "\ufeffé",
        "empty": "",
        ".hidden": "x",
        "_u.txt": "y",
        "a:b*.gz": "z",
        "ночь": "\0",
    }
    for name, text in texts.items():
        (source_dir / name).write_bytes(text.encode())

    rows = sorted(collect_rows(read_text_directory(spark, source_dir)))
    assert [row[1:] for row in rows] == [
        (name, f"{source_dir}/{name}", texts[name]) for name in sorted(texts)
    ]
    assert len({row[0] for row in rows}) == len(texts)


def test_remote_storage_listing_includes_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name, text in {".hidden": "x", "_empty": "", "a b%20": "abc"}.items():
        (tmp_path / name).write_text(text)
    assert sorted(Folder(spark, tmp_path).files()) == [
        (".hidden", 1),
        ("_empty", 0),
        ("a b%20", 3),
    ]


def test_loads_and_indexes_directory_with_custom_columns_and_rules(spark, songs_folder):
    columns = Columns(doc_id="id", doc_name="file", raw_text="body", token="term")
    files_df = directory.load_directory(spark, songs_folder, columns=columns)
    assert files_df.columns == ["file", "doc_path", "body"] and files_df.count() == 6
    rules = TextRules(contractions=["ever"], stop_words=["love", "sea"])
    weights_df = directory.index_directory(
        spark, songs_folder, columns=columns, rules=rules
    )
    assert weights_df.columns == ["id", "file", "doc_path", "term", "tf_idf"]
    assert_rows_equal(
        weights_df.select("file", "term"),
        [("encore.txt", "for"), ("b.txt", "sky"), ("c.txt", "road")],
    )


def test_reads_uri_with_custom_encoding_and_column_names(spark, tmp_path):
    (tmp_path / "old.txt").write_bytes("café".encode("latin-1"))
    columns = Columns(doc_path="location", raw_text="body")
    files_df = read_text_directory(
        spark, tmp_path.as_uri(), columns, encoding="latin-1"
    )
    assert_rows_equal(
        files_df.select("location", "body"), [(f"{tmp_path}/old.txt", "café")]
    )
    assert_rows_equal(
        read_text_directory(spark, tmp_path).select("raw_text"), [("caf\ufffd",)]
    )


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("missing", "not a directory"),
        ("only/sub/file", "not a directory"),
        ("only", "no files"),
    ],
)
def test_rejects_paths_without_documents(spark, tmp_path, name, message):
    (tmp_path / "only" / "sub").mkdir(parents=True)
    (tmp_path / "only" / "sub" / "file").write_text("text")
    with pytest.raises(ValueError, match=message):
        read_text_directory(spark, tmp_path / name)


def test_search_directory_writes_ranked_hits(run, songs_folder, tmp_path):
    (tmp_path / "queries.txt").write_text("love forever\n\nLove\nsea\n")
    run("search-directory", songs_folder, tmp_path / "queries.txt", tmp_path / "hits")
    idf_two_docs = math.log(7 / 3)
    idf_one_doc = math.log(7 / 2)
    expected_hits = [
        (1, 1, "ballad.txt", 17 * idf_two_docs),
        (1, 2, "encore.txt", 3 * idf_two_docs + idf_one_doc),
        (4, 1, "a.txt", idf_two_docs),
        (4, 2, "d.txt", idf_two_docs),
    ]
    assert_rows_equal(
        pq.read_table(tmp_path / "hits"),
        [
            (query_id, position, name, f"{songs_folder}/{name}", score)
            for query_id, position, name, score in expected_hits
        ],
    )


def test_find_searches_published_index(run, songs_folder, tmp_path, capsys):
    run("index", songs_folder, tmp_path / "index")
    run("find", tmp_path / "index", "love", "forever", "--hits", 1)
    assert (
        capsys.readouterr().out
        == f"1\t14.404064\tballad.txt\t{songs_folder}/ballad.txt\n"
    )


def test_serve_processes_each_incoming_query_exactly_once(
    spark, run, songs_folder, tmp_path
):
    queries_dir = tmp_path / "inbox"
    results_store = SnapshotStore(spark, tmp_path / "out" / "answers")
    queries_dir.mkdir()
    (tmp_path / "stop.txt").write_text("sky\n")
    options = [
        "--column",
        "query_text=q",
        "--column",
        "doc_name=file",
        "--stop-words",
        tmp_path / "stop.txt",
    ]
    command = [
        "serve",
        songs_folder,
        queries_dir,
        tmp_path / "out",
        "--hits",
        1,
        *options,
    ]

    def submit_queries(filename, queries):
        pq.write_table(
            pa.table({"query_id": list(queries), "q": list(queries.values())}),
            tmp_path / filename,
        )
        (tmp_path / filename).rename(queries_dir / filename)

    with running(spark, run, *command, "--every", "200 milliseconds") as job:
        wait_until(job, lambda: spark.streams.active)
        submit_queries("first.parquet", {1: "love", 2: "sky"})
        wait_until(job, lambda: results_store.latest().parts("hits"))
    (songs_folder / "0 too late.txt").write_text("sea sea")
    submit_queries("second.parquet", {1: "love", 3: "sea"})
    run(*command, "--once")
    assert_rows_equal(
        results_store.latest().table("hits").select("query_id", "file"),
        [(1, "ballad.txt"), (3, "a.txt")],
    )


def test_sync_applies_directory_changes_to_index(
    spark, run, songs_folder, tmp_path, monkeypatch, capsys
):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    def get_top_hit(keyword):
        run("find", tmp_path / "index", keyword, "--hits", 1)
        return capsys.readouterr().out.split("\t")[2]

    run("sync", songs_folder, tmp_path / "index")
    assert capsys.readouterr().out == "added\t6\n"
    (songs_folder / "a.txt").unlink()
    for name, text in {"b.txt": "sky sea", "c.txt": "road", "empty.txt": ""}.items():
        (songs_folder / name).write_text(text)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "commit", interrupt_commit)
        directory.sync_directory_index(spark, songs_folder, tmp_path / "index")
    assert get_top_hit("sea") == "a.txt"

    texts = {file.name: file.read_text() for file in songs_folder.iterdir()}
    weights = dict.fromkeys([*texts, "a.txt"], {}) | plain.weights(plain.counts(texts))
    change_types = {"a.txt": "removed", "b.txt": "edited", "empty.txt": "added"}
    assert_rows_equal(
        directory.sync_directory_index(spark, songs_folder, tmp_path / "index"),
        [
            (
                name,
                change_types.get(name, "unchanged"),
                len(doc_weights),
                sum(doc_weights.values(), 0.0),
            )
            for name, doc_weights in weights.items()
        ],
    )
    run("sync", songs_folder, tmp_path / "index")
    assert capsys.readouterr().out == "unchanged\t6\n"


def test_job_prints_output_path(run, awkward_dir, tmp_path, capsys):
    run("job", "corpus_size", awkward_dir, tmp_path)
    assert pq.read_table(capsys.readouterr().out.strip()).to_pylist() == [
        {"n_docs": 146}
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["search-directory"], "required: directory"),
        (["index", "/no/such/folder", "unused"], "not a directory"),
        (["sync", "/no/such/folder", "unused"], "not a directory"),
        (["serve", "unused", "unused", "unused", "--column", "title=x"], "ROLE=NAME"),
        (
            ["job", "corpus_size", "unused", "unused", "--every", "1 second"],
            "does not take every",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
