"""Check reports that cannot be expressed in SQL against brute-force results on the sample tables."""

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import passenger_profile, readings
from tablewright.sources.schemas import CROP_FEATURES
from tests import exact_clustering as exact
from tests import points as brute
from tests.compare import assert_same_rows


def read_finite_rows(data_dir, table, columns=slice(None)):
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    pdf = pdf.set_index(pdf.columns[0]).sort_index().astype(float).loc[:, columns]
    return pdf[np.isfinite(pdf).all(axis=1)]


@pytest.fixture(scope="module")
def scans(medium_dir):
    return read_finite_rows(medium_dir, "sensor_scans")


def collect_ordered(result_df, input_pdf):
    ordered_pdf = (
        result_df.toPandas().set_index(input_pdf.index.name).sort_index(kind="stable")
    )
    assert ordered_pdf.index.unique().equals(input_pdf.index)
    return ordered_pdf


def test_bootstrap_and_sketch_reports_on_edge_case_tables(spark, odd_dir):
    intervals = passenger_profile.age_mean_bootstrap(spark, odd_dir).collect()
    assert intervals and all(
        row.ci_low <= row.mean_age <= row.ci_high for row in intervals
    )
    min_max_filter = "percent IN (0, 100)"
    approx_df = (
        readings.approx_series_quantiles(spark, odd_dir)
        .where(min_max_filter)
        .drop("row_count")
    )
    assert_same_rows(
        approx_df.collect(),
        readings.series_quantiles(spark, odd_dir).where(min_max_filter).collect(),
    )
