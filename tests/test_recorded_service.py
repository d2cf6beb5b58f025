"""Recorded responses must never be broadcast, regardless of their estimated size."""

from skyledger.plans.feeds.queries import forecast_extract
from skyledger.plans.sql import load_statement
from tests.support import assert_matches_sql, executed_plan, plans_of_writes


def test_response_bodies_are_not_broadcast_when_fetched_or_reported(spark, odd_data):
    with plans_of_writes() as write_plans:
        report_df = forecast_extract(spark, odd_data)
    assert write_plans
    assert "BroadcastExchange" not in "".join([*write_plans, executed_plan(report_df)])
    assert_matches_sql(report_df, odd_data, load_statement("forecast_extract"))
