"""Check every catalog query against its SQL definition, or against its invariants if it has none."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_matches_sql
from tests.guarantees import CHECKS
from tests.odd_tables import write_tables
from tidegauge.plans import load_sql_definition
from tidegauge.plans.catalog import QUERIES


def check_query(spark: SparkSession, name: str, data_dir: Path) -> None:
    result = QUERIES[name](spark, str(data_dir))
    if name in CHECKS:
        CHECKS[name](result.toArrow().to_pandas(), data_dir)
    else:
        assert_matches_sql(result, data_dir, load_sql_definition(name))


@pytest.fixture(scope="module")
def checks(request, spark, data_root, tmp_path_factory):
    """Run the selected checks in a thread pool, since a single query on tables this small leaves most cores idle."""
    data_dirs = {
        "sample": data_root / "sf0.01",
        "odd": write_tables(tmp_path_factory.mktemp("odd"), seed=1),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), seed=None),
    }
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (p["tables"], p["name"]): pool.submit(
            check_query, spark, p["name"], data_dirs[p["tables"]]
        )
        for p in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query(checks, tables, name):
    checks[tables, name].result()
