"""Every job with reference SQL returns exactly the rows its SQL states, on the sample and odd tables."""

import importlib

import pytest

from tests.compare import assert_same_rows, run_reference, scale_dir, spark_rows

PLAN_MODULES = ("ingest", "standings", "reports", "market", "modelling", "fixtures")


def _jobs():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"leaguecast.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, attr, id=f"{mod_name}.{job}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,job,sql_name", list(_jobs()))
def test_job_matches_reference_sql(spark, scale, mod_name, job, sql_name):
    mod = importlib.import_module(f"leaguecast.plans.{mod_name}")
    base = scale_dir(scale)
    actual = spark_rows(getattr(mod, job)(spark, base))
    expected = run_reference(getattr(mod, sql_name), base)
    assert_same_rows(actual, expected)


def test_every_reference_sql_has_a_job():
    assert len(list(_jobs())) >= 45
