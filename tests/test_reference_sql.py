"""Every job that has reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import cubeforge.plans
from cubeforge.plans.reference import reference_sql, reference_sql_names
from tests.compare import assert_same_rows


def _job(name: str):
    for info in pkgutil.iter_modules(cubeforge.plans.__path__):
        module = importlib.import_module(f"cubeforge.plans.{info.name}")
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, medium_dir, name):
    job = _job(name)
    assert_same_rows(job(spark, medium_dir), medium_dir, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job = _job(name)
    assert_same_rows(job(spark, odd), odd, reference_sql(name))
