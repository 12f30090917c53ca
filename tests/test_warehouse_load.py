import math
import shutil
from collections.abc import Iterator

import pytest
from staffmart.plans.star_etl import store_keyed_star, store_star
from staffmart.quality.warehouse import reconcile
from staffmart.sources.catalog import CatalogWarehouse
from staffmart.sources.jdbc import JdbcWarehouse, session_database
from staffmart.sources.star_store import StarStore
from tests.support import make_df, make_record


@pytest.fixture
def catalog(spark) -> CatalogWarehouse:
    return CatalogWarehouse.in_scratch(spark)


@pytest.fixture
def database(spark) -> Iterator[JdbcWarehouse]:
    with session_database(spark) as url:
        yield JdbcWarehouse(spark, url)


@pytest.fixture(scope="module")
def newer_store(spark) -> StarStore:
    """Build a store of two employees: one label at the length limit, one a trailing space over it."""
    store = StarStore.in_scratch(spark)
    rows = [
        make_record("E8", upskilling_required="😀" * 10, salary_after_ai=math.inf),
        make_record("E9", upskilling_required="Yes".ljust(11), job_status=None),
    ]
    store_star(make_df(spark, rows), store)
    return store


def interrupt_after_dim_job(table_name: str) -> None:
    if table_name == "dim_job":
        raise InterruptedError


def test_rejects_invalid_namespace_identifier(spark):
    with pytest.raises(ValueError, match="plain SQL name"):
        CatalogWarehouse(spark, "star; DROP TABLE x")
