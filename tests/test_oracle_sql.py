"""Every query with reference SQL returns the same rows as DuckDB."""

import pytest

from linkrank.plans import duckdb_sql, queries
from tests.oracle import duckdb_rows, same_rows


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    cols, expected = duckdb_rows(folder, duckdb_sql.QUERIES[name])
    df = getattr(queries, name)(spark, folder)
    assert df.columns == cols
    diff = same_rows([tuple(r) for r in df.collect()], expected)
    assert diff is None, diff
