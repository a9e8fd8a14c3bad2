from datetime import timedelta

import pytest
from tests.golden import FEATURES, FIRST_RUN_TIME, SALES, STORES
from tests.support import (
    physical_plan,
    rows,
)
from tillbook.plans import queries
from tillbook.plans.star import Mart
from tillbook.sources.tables import Table

NEXT_DAY = FIRST_RUN_TIME + timedelta(days=1)


def test_store_week_rollup_uses_hash_aggregate(spark, small_dir):
    plan_lines = physical_plan(queries.store_week(spark, small_dir)).splitlines()
    fact_aggregate = [
        line for line in plan_lines if "partial_sum(weekly_sales" in line
    ][-1]
    assert "HashAggregate" in fact_aggregate
