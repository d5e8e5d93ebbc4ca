"""How often the final plans read the event log."""

from __future__ import annotations

import pytest

from searchlens import session
from searchlens.operators import modeling as operators
from searchlens.plans import batch, inputs, modeling


def _log_scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("timestampType")


@pytest.mark.parametrize("job", [batch.enrich_results, batch.attribute_clicks])
def test_attribution_reads_the_log_at_most_twice(spark, sf0001, job):
    out = job(spark, sf0001)
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert 1 <= final.count("FileScan parquet") <= 2


def test_click_model_reads_the_log_once(spark, sf0001, monkeypatch):
    """All other steps read tables that the job wrote."""
    scans = []

    def counted(df, name):
        scans.append(_log_scans(df))
        return session.written(df, name)

    for module in (inputs, operators):
        monkeypatch.setattr(module, "written", counted)
    out = modeling.click_probability_model(spark, sf0001)
    assert _log_scans(out) == 0 and sum(scans) == 1
