import datetime as dt
import math
import os

import pytest
from dockflow.plans import history_upkeep
from support import as_bag, assert_same, duck, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def bag(rows):
    return as_bag(spark_rows(rows)[1])


def test_thinning_matches_sql(spark, data):
    assert_same(history_upkeep.history_thinning(spark, data), duck(data), history_upkeep.HISTORY_THINNING_SQL)
