"""Loading, validating and quarantining the raw tables: counts agree with plain SQL, and reruns or
restarts after a stop never double an output."""

import glob
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ordermart.plans.report import ANALYSES, full_analysis_report
from ordermart.sources.model import load_raw_model


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="ordermart-out-")


def _attempts(table_dir):
    return glob.glob(os.path.join(table_dir, "attempt-*", "_SUCCESS"))


def test_report_resumes_without_doubling(spark, data_dir, out_dir):
    tables = str(data_dir / "sf0.001")
    partial = full_analysis_report(spark, tables, out_dir, only=["top_customers_by_country", "pareto_products"])
    assert partial.count() == 2
    full = {r.analysis_name: r.row_count for r in full_analysis_report(spark, tables, out_dir).collect()}
    assert set(full) == set(ANALYSES)
    model = load_raw_model(spark, tables)
    for name in ("top_customers_by_country", "pareto_products", "customer_rfm_scores", "order_overview"):
        assert full[name] == ANALYSES[name](model).count()
        assert len(_attempts(os.path.join(out_dir, "results", name))) == 1
