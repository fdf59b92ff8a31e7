"""The strict scan lands accepted and rejected lines in one pass, and can
instead stop at the first rejected line."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablekit.plans import drop_reports as drops
from tablekit.session import new_run_dir
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landed_quarantine_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    landing = new_run_dir(spark, "strict-test")
    accepted = drops.strict_employee_scan(drops.drops(spark, data_dir), landing_path=landing)
    assert_same_rows(accepted, data_dir, drops.STRICT_SCAN_SQL)
    assert_same_rows(drops.read_quarantine(spark, landing), data_dir, drops.DROP_QUARANTINE_SQL)


def test_fail_fast_stops_on_a_bad_line(spark, data_root):
    lines = drops.drops(spark, f"{data_root}/odd")
    with pytest.raises((PySparkException, Py4JJavaError)) as caught:
        drops.strict_employee_scan(lines, fail_fast=True).collect()
    assert "invalid drop line" in str(caught.value)
