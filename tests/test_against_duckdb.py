"""Every job against an independent DuckDB statement of it, on the given tables."""

import inspect
import os

import pytest

from tests.compare import compare
from wayfarer import queries
from wayfarer.plans import activity_sql, metrics_sql, quality_sql

SQL_MODULES = (metrics_sql, activity_sql, quality_sql)
ALIASES = {"masked_features": "MASKED_FEATURES_SQL"}


def _statement(name):
    const = ALIASES.get(name, name.upper())
    for mod in SQL_MODULES:
        sql = getattr(mod, const, None)
        if isinstance(sql, str):
            return sql
    return None


JOBS = sorted((name, fn) for name, fn in inspect.getmembers(queries, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == queries.__name__ and _statement(name))
CORE = ["segment_users", "perk_scores", "masked_features", "user_features", "feature_quartiles"]


@pytest.mark.parametrize("name", [n for n, _ in JOBS])
def test_job_matches_duckdb_small(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    problems = compare(getattr(queries, name)(spark, folder), folder, _statement(name))
    assert not problems, problems
