"""Every model job against its independently written DuckDB query, on clean and dirty data."""

import pytest

from starloom.jobs import models
from tests.support import assert_same_rows

CASES = [
    ("stage_regions", models.STAGE_REGIONS_SQL),
    ("stage_nations", models.STAGE_NATIONS_SQL),
    ("stage_customers", models.STAGE_CUSTOMERS_SQL),
    ("stage_suppliers", models.STAGE_SUPPLIERS_SQL),
    ("stage_parts", models.STAGE_PARTS_SQL),
    ("stage_part_suppliers", models.STAGE_PART_SUPPLIERS_SQL),
    ("stage_orders", models.STAGE_ORDERS_SQL),
    ("stage_line_items", models.STAGE_LINE_ITEMS_SQL),
    ("order_items", models.ORDER_ITEMS_SQL),
    ("customer_flags", models.CUSTOMER_FLAGS_SQL),
    ("customer_tiers", models.CUSTOMER_TIERS_SQL),
    ("part_suppliers_v1", models.PART_SUPPLIERS_V1_SQL),
    ("part_suppliers_v2", models.PART_SUPPLIERS_V2_SQL),
    ("dim_customers", models.DIM_CUSTOMERS_SQL),
    ("dim_suppliers", models.DIM_SUPPLIERS_SQL),
    ("dim_parts", models.DIM_PARTS_SQL),
    ("fct_order_items", models.FCT_ORDER_ITEMS_SQL),
    ("fct_orders", models.FCT_ORDERS_SQL),
    ("agg_customer_orders", models.AGG_CUSTOMER_ORDERS_SQL),
    ("agg_supplier_orders", models.AGG_SUPPLIER_ORDERS_SQL),
    ("agg_monthly_gross_revenue", models.AGG_MONTHLY_GROSS_REVENUE_SQL),
    ("agg_returned_orders_by_month", models.AGG_RETURNED_ORDERS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["small", "odd"])
def test_model_matches_reference_sql(spark, request, data, name, sql):
    location = request.getfixturevalue(data)
    df = getattr(models, name)(spark, location)
    ordered = name == "agg_returned_orders_by_month"
    assert_same_rows(df, location, sql, ordered=ordered)
