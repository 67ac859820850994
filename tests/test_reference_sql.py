"""Every job with reference SQL returns the same rows as the SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from skein.plans import catalog
from skein.plans.reference_sql import BY_NAME
from tests.comparing import as_multiset, duckdb_rows


@pytest.mark.parametrize("name", sorted(BY_NAME))
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    result = getattr(catalog, name)(spark, tables)
    got = as_multiset(result.collect())
    want = as_multiset(duckdb_rows(tables, BY_NAME[name]))
    assert got == want, f"{name}: {len(got - want)} unexpected, {len(want - got)} missing"
