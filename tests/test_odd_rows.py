"""Every job runs on the small copy of the tables with nulls, repeated rows and repeated keys,
and every job with reference SQL still agrees with it there."""

import importlib
import os
import pkgutil

import pytest

import storefront.plans
from tests.conftest import data_root
from tests.oracle import assert_same


def _jobs():
    for info in pkgutil.iter_modules(storefront.plans.__path__):
        module = importlib.import_module(f"storefront.plans.{info.name}")
        for name, fn in sorted(vars(module).items()):
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                params = fn.__code__.co_varnames[: fn.__code__.co_argcount]
                if params == ("spark", "source"):
                    sql = getattr(module, name.upper() + "_SQL", None)
                    yield pytest.param(fn, sql, id=f"{info.name}.{name}")


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("job,sql", list(_jobs()))
def test_job_on_odd_rows(spark, odd, job, sql):
    df = job(spark, odd)
    if sql is None:
        df.collect()
    else:
        assert_same(df, odd, sql)
