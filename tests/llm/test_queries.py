"""Compare corpus queries with their reference SQL, for those that can be expressed in SQL."""

import pytest

from tests.compare import assert_matches_sql
from tidegauge.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.similar_vector_groups,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        query(spark, str(data_dir)),
        data_dir,
        queries.load_reference_sql(query.__name__),
    )
