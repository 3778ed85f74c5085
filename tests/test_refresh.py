"""The daily refresh replaces all nine report tables and retries a failing one once."""

import tempfile
from collections import Counter

import pytest

from ledgerlens.plans import inputs, reports
from support import data_dir


def test_refresh_replaces_every_report(spark):
    root, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="ledgerlens-reports-")
    first = sorted(tuple(r) for r in reports.refresh_daily_reports(spark, root, folder).collect())
    assert [table for table, _ in first] == sorted(reports.REPORT_TABLES.values())
    assert dict(first)[reports.REPORT_TABLES["device_usage"]] == reports.device_usage(spark, root).count()
    assert sorted(tuple(r) for r in reports.refresh_daily_reports(spark, root, folder).collect()) == first


@pytest.mark.parametrize("failures", [1, 2])
def test_a_failing_report_is_tried_twice(spark, monkeypatch, failures):
    root, tries, failing = data_dir("sf0.001"), Counter(), reports.REPORT_TABLES["time_of_day"]

    def write(df, table, **sink):
        tries[table] += 1
        if table == failing and tries[table] <= failures:
            raise OSError("sink is away")

    monkeypatch.setattr(reports, "write_report", write)
    tables = [read(spark, root) for read in (inputs.valid_ledger, inputs.accounts, inputs.customers)]
    if failures == 1:
        assert len(reports.refresh_reports(*tables, folder="unused", retry_delay_seconds=0)) == 9
    else:
        with pytest.raises(OSError, match="sink is away"):
            reports.refresh_reports(*tables, folder="unused", retry_delay_seconds=0)
    assert tries[failing] == 2
