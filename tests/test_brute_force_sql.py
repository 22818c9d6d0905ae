"""Every query with a brute-force SQL statement matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from berthwatch.plans import queries, brute_force_sql
from compare import assert_same


@pytest.mark.parametrize("name", brute_force_sql.names())
def test_query_matches_brute_force_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, sf001, brute_force_sql.statement(name))
