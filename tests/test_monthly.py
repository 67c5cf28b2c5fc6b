"""Monthly figures: equal to a full count, also after renewing only the months that changed."""

import os

import duckdb
import pytest

from shop_support import assert_same, duck_for
from souq.operators import monthly
from souq.plans import monthly as plans


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_monthly_profit(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(plans.monthly_profit(spark, folder), duck_for(folder), monthly.MONTHLY_PROFIT_SQL)
