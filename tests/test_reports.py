"""Report jobs against DuckDB queries, on clean and dirty data."""

import pytest

from starloom.jobs import reports
from tests.support import assert_same_rows

CASES = [
    "revenue_by_customer_segment", "customer_value_profile", "supplier_scorecard",
    "inventory_by_stock_status", "sales_by_ship_month_and_mode", "line_sales_by_order_priority",
    "supplier_revenue_by_balance_band", "returns_by_supplier_nation_monthly",
    "profit_by_customer_region_monthly", "supplier_offer_coverage", "fulfilment_lag_by_ship_mode",
    "sourcing_savings_by_part", "active_orders_by_supplier_region", "customer_order_gaps",
    "customer_cohort_retention", "restate_monthly_revenue", "business_pulse",
    "allocate_stock_to_open_lines", "suppliers_delaying_orders", "returns_known_at_order",
    "parts_bought_together",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("data", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, data, name):
    location = request.getfixturevalue(data)
    df = getattr(reports, name)(spark, location)
    assert_same_rows(df, location, getattr(reports, f"{name.upper()}_SQL"))
