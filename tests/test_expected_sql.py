"""Every query with DuckDB SQL returns the same multiset of rows as that
SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from oracle import SQL_DIR, compare, expected_sql
from paylens import catalog

ALIASES = {"sort_report": catalog.refused_legitimate_report, "sink_save_modes": catalog.report_save_modes}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, name, scale):
    query = ALIASES.get(name) or getattr(catalog, name)
    tables_dir = data_dir(scale)
    missing, unexpected = compare(query(spark, tables_dir), tables_dir, expected_sql(name))
    assert not missing and not unexpected, (list(missing.items())[:3], list(unexpected.items())[:3])
