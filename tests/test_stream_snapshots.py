"""The snapshot of a batch log against a direct statement of it."""

import pytest

from tablekit.plans import stream_snapshots
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(stream_snapshots.stream_log_compaction(spark, data_dir), data_dir, stream_snapshots.SNAPSHOT_SQL)
