"""Every basket job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from grovecart.plans import baskets
from tests.conftest import data_root
from tests.oracle import assert_same

JOBS = sorted(k for k in baskets.REFERENCE_SQL if not k.startswith("streaming_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, folder, name):
    tables = os.path.join(data_root(), folder)
    df = getattr(baskets, name)(spark, tables)
    assert_same(df, tables, baskets.REFERENCE_SQL[name])
