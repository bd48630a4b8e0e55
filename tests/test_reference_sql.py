"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from stakelake.operators.reference_sql import REFERENCE_SQL
from stakelake.plans import from_tables
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    tables = f"{data_root()}/{dataset}"
    expected = duck(tables, REFERENCE_SQL[name])
    assert_same_rows(getattr(from_tables, name)(spark, tables), expected)
