"""Every census scan, dictionary and encoding job equals its reference SQL."""

from __future__ import annotations

import os

import pytest

from grovecart.plans import census
from tests.conftest import data_root
from tests.oracle import assert_same

JOBS = sorted(census.REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, folder, name):
    tables = os.path.join(data_root(), folder)
    df = getattr(census, name)(spark, tables)
    assert_same(df, tables, census.REFERENCE_SQL[name])
