"""Intermediate tables are removed on request, and nothing else is."""

from __future__ import annotations

import os

from grovecart import session
from grovecart.plans import census


def test_only_intermediate_tables_are_removed(spark, sf0001, monkeypatch):
    # Tables of other tests stay: this test has records of its own.
    monkeypatch.setattr(session, "_INTERMEDIATE", {})
    monkeypatch.setattr(session, "_MEMO", {})
    run = census.census_fit(spark, sf0001)
    paths = [p for of_application in session._INTERMEDIATE.values() for p in of_application]
    assert paths and all(os.path.isdir(p.removeprefix("file:")) for p in paths)
    assert session.remove_intermediate_tables(spark) == len(paths)
    assert not any(os.path.exists(p.removeprefix("file:")) for p in paths)
    assert os.path.isdir(run.out_dir.removeprefix("file:"))
    # The next job builds them anew.
    assert census.holdout_error(spark, sf0001).first().test_rows > 0
    assert session.remove_intermediate_tables(spark) > 0 == session.remove_intermediate_tables(spark)
