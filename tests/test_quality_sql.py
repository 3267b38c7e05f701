"""Data-quality reports against SQL that states their results."""

import pytest

from memberlens.plans import quality, quality_sql
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("order_validation", quality_sql.ORDER_VALIDATION_SQL),
    ("member_validation", quality_sql.MEMBER_VALIDATION_SQL),
    ("late_arrivals", quality_sql.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, sql, folder):
    root = data_dir(folder)
    assert_same(getattr(quality, name)(spark, root), root, sql)
