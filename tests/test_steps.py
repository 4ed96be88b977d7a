"""Single-step jobs agree with their reference SQL, sorts keep their order."""

from __future__ import annotations

import pytest

from compare import assert_same_order, assert_same_rows
from feedlens.plans import steps as S

CASES = [
    (S.project_columns, S.PROJECT_COLUMNS_SQL),
    (S.derive_columns, S.DERIVE_COLUMNS_SQL),
    (S.drop_columns, S.DROP_COLUMNS_SQL),
    (S.rename_columns, S.RENAME_COLUMNS_SQL),
    (S.filter_rows, S.FILTER_ROWS_SQL),
    (S.group_by_expression, S.GROUP_BY_EXPRESSION_SQL),
    (S.sort_descending, S.SORT_DESCENDING_SQL),
    (S.sort_mixed, S.SORT_MIXED_SQL),
    (S.extract_year_of_joining, S.EXTRACT_YEAR_OF_JOINING_SQL),
    (S.decode_record_bytes, S.DECODE_RECORD_BYTES_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_step_matches_reference_sql(spark, duck_views, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir), sql)


@pytest.mark.parametrize("job,sql", [(S.sort_descending, S.SORT_DESCENDING_SQL), (S.sort_mixed, S.SORT_MIXED_SQL)])
def test_sorts_keep_order(spark, duck_views, odd, job, sql):
    assert_same_order(job(spark, odd), duck_views(odd), sql, [0, 3, 4])
