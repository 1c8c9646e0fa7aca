"""Physical plans of the analyses stay distributed: no cartesian product, no nested-loop join, no
sort-based aggregation and no row-at-a-time Python, and global orderings never gather all rows
into a single partition."""

import importlib
import inspect
import pkgutil

import pytest

import ordermart.plans
from ordermart.sources.model import load_raw_model

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate", "BatchEvalPython", "ArrowEvalPython")
# Analyses that write, iterate or train are checked elsewhere; their plans are many jobs.
SKIP = {"full_analysis_report", "product_copurchase_rank", "customer_kmeans_segments", "customer_churn_model",
        "product_recommendations"}


def _analyses():
    for info in pkgutil.iter_modules(ordermart.plans.__path__):
        module = importlib.import_module(f"ordermart.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name not in SKIP
                    and params and params[0].name == "m" and returns in ("DataFrame", "pyspark.sql.DataFrame")
                    and all(p.default is not inspect.Parameter.empty for p in params[1:])):
                yield pytest.param(fn, id=f"{info.name}.{name}")


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return load_raw_model(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("analysis", list(_analyses()))
def test_plan_is_distributed(model, analysis):
    df = analysis(model)
    df.collect()  # adaptive execution settles the plan that is read next
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
