"""Tests for the initial sync of a directory to its index."""

from __future__ import annotations

import math

from termloom.jobs.directory import sync_directory_index
from termloom.operators.changes import IndexStore
from tests.support import assert_rows_equal


def test_initial_sync_materializes_raw_text_once(spark, tmp_path, stored_plans):
    source_dir = tmp_path / "texts"
    index_path = str(tmp_path / "index")
    source_dir.mkdir()
    for name, text in {"a": "sea sky", "b": "sea", "c": ""}.items():
        (source_dir / name).write_text(text)
    expected = [
        ("a", "added", 2, math.log(1.5)),
        ("b", "added", 1, 0.0),
        ("c", "added", 0, 0.0),
    ]
    assert_rows_equal(
        sync_directory_index(spark, str(source_dir), index_path), expected
    )
    assert sum("raw_text" in plan for plan in stored_plans) == 1
    assert IndexStore(spark, index_path).quarantine().isEmpty()
