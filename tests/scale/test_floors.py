"""Tests for pruning requests whose top-k results a document block cannot improve."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termloom.plans.blocks import Block
from termloom.search import sweep


def test_skips_posting_lists_when_score_threshold_exceeds_upper_bound(monkeypatch):
    indices = np.arange(2)
    layout = {
        "id": pa.array([1, 2]),
        "vocabulary": pa.array([7]),
        "size": np.ones(2),
        "row": indices,
        "token": indices * 0,
    }
    request_block = Block(
        **layout, boost=np.ones(2), depth=np.array([1, 1]), floor=np.array([3.5, 3.0])
    )
    document_block = Block(
        **layout,
        weight=np.array([3.0, 1.0]),
        sure=indices >= 0,
        by_weight=indices,
        by_token=indices,
    )
    scanned_requests = []
    read_depths = sweep._read_depths
    monkeypatch.setattr(
        sweep,
        "_read_depths",
        lambda *args: scanned_requests.extend(args[0]) or read_depths(*args),
    )
    (hits,) = sweep._top_hits_in_block(request_block, document_block, 1.0)
    assert hits.select(["request", "doc_id", "doc_rank"]).to_pylist() == [
        {"request": 2, "doc_id": 1, "doc_rank": 3.0}
    ]
    assert scanned_requests == [1]
