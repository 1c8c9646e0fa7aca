"""Each analysis with a SQL statement of its result (constant NAME_SQL beside function NAME) must
return the same multiset of rows as that SQL run in DuckDB over the same raw tables."""

import importlib
import pkgutil

import pytest

import ordermart.plans
from compare import assert_same, duck
from ordermart.sources.model import load_raw_model


def _cases():
    for info in pkgutil.iter_modules(ordermart.plans.__path__):
        module = importlib.import_module(f"ordermart.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr != "MODEL_CTE":
                name = attr[:-4].lower()
                fn = getattr(module, name, None)
                if callable(fn) and fn.__module__ == module.__name__:
                    yield pytest.param(module, name, id=f"{info.name}.{name}")


CASES = list(_cases())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql_statement(spark, data_dir, scale, module, name):
    tables = str(data_dir / scale)
    result = getattr(module, name)(load_raw_model(spark, tables)).collect()
    _, expected = duck(tables, getattr(module, name.upper() + "_SQL"))
    assert_same(result, expected)


def test_every_registered_analysis_has_a_case():
    assert len(CASES) >= 39
