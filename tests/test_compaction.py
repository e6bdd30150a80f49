"""Joining the post table's small files: same rows, fewer files, safe at any moment."""

from __future__ import annotations

import pytest
from postpulse.sources import tables
from postpulse.sources.storage import ChangedMeanwhile, Manifests


def test_of_two_writers_one_wins(spark, scratch):
    manifests = Manifests(spark, f"{scratch}/m")
    seen = manifests.newest()
    manifests.put({"a": 1}, seen)
    with pytest.raises(ChangedMeanwhile):
        manifests.put({"a": 2}, seen)
    assert manifests.newest() == {"a": 1, "number": 1}
