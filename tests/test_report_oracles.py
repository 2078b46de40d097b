"""Every report with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from loadshape.operators.report_sql import ORACLES
from loadshape.plans import curation, generation, learning, reports
from tests.frames import assert_same_rows, duckdb_frame, spark_frame

JOBS = {
    "curate_readings": curation.curate_readings,
    "read_activity_profiles": generation.read_activity_profiles_job,
    "read_temperature_trace": generation.read_temperature_trace_job,
    "thermal_load": generation.thermal_load,
    "degree_features": learning.degree_features,
    "lag_features": learning.lag_features,
    "assemble_profiles": learning.assemble_profiles,
}


def job_for(name):
    return JOBS.get(name) or getattr(reports, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    actual = spark_frame(job_for(name)(spark, folder))
    expected = duckdb_frame(folder, ORACLES[name])
    assert_same_rows(actual, expected)
