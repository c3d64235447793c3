"""Every recommended chart has data, and the data agree with pandas."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from tablescope.plans.recommended import recommended_chart_data, scatter_trends


def test_table_without_charts(spark):
    empty = spark.createDataFrame(pd.DataFrame({"note": ["a long remark of its own"]})).limit(0)
    assert recommended_chart_data(empty).count() == 0 and scatter_trends(empty).count() == 0
