"""The full analysis run, stopped by a failing report and restarted, equals an unbroken run."""

import os

import pytest

from marketstar.plans import analysis_run
from marketstar.sources.raw import read_raw_inputs
from tests.conftest import DATA_DIR


def _counts(df):
    return {r.output_name: r.row_count for r in df.collect()}


def test_restart_after_failure_equals_unbroken_run(spark, tmp_path, monkeypatch):
    raw = read_raw_inputs(spark, os.path.join(DATA_DIR, "sf0.001"))
    unbroken = _counts(analysis_run.run(raw, str(tmp_path / "unbroken")))
    assert len(unbroken) == 30

    def broken(star):
        raise RuntimeError("stopped")

    reports = dict(analysis_run.REPORTS)
    monkeypatch.setitem(analysis_run.REPORTS, "top_customers", broken)
    with pytest.raises(RuntimeError):
        analysis_run.run(raw, str(tmp_path / "restarted"))
    monkeypatch.setattr(analysis_run, "REPORTS", reports)
    assert _counts(analysis_run.run(raw, str(tmp_path / "restarted"))) == unbroken
