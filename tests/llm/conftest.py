"""Physical plan check for operators that must run without Python on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest


@pytest.fixture
def built_ins_only(stored_plans: list[str]) -> Iterator[None]:
    """Fail if any table derived from the test's input is computed with Python or a cross join."""
    yield
    derived_plans = "".join(plan for plan in stored_plans if "FileScan" in plan)
    assert derived_plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", derived_plans
    )
