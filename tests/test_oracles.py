"""Every job that has reference SQL beside it must return the same rows as DuckDB at sf0.01."""

import importlib
import pkgutil

import pytest

import storefront.plans
from tests.oracle import assert_same


def _pairs():
    for info in pkgutil.iter_modules(storefront.plans.__path__):
        module = importlib.import_module(f"storefront.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}")


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
