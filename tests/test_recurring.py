"""Scheduled builds continue from stored tables, go on after a stop, and repeat without effect."""

from starloom.functions.times import ntz
from starloom.jobs import recurring
from starloom.jobs.loads import order_items_table, upsert_order_items
from starloom.operators.storage import RunTable
from starloom.session import new_run_dir
from starloom.sources.current import loaded_before
from starloom.sources.raw import read_raw
from tests.support import assert_same_rows


def test_runs_match_reference_sql_after_a_stop_and_when_repeated(spark, odd):
    root = new_run_dir(spark, "recurring")
    # The first run stopped after it had stored the order lines.
    landed = [loaded_before(read_raw(spark, odd, t), ntz(recurring.RUN_TIMES[0])) for t in ("raw_orders", "raw_lineitem")]
    upsert_order_items(order_items_table(spark, root), *landed)
    assert_same_rows(recurring.run_recurring_builds(spark, odd, root), odd, recurring.RUN_RECURRING_BUILDS_SQL)
    repeated = recurring.run_recurring_builds(spark, odd, root)
    assert_same_rows(repeated, odd, recurring.RUN_RECURRING_BUILDS_SQL)
    for table in ("order_items", "orders_snapshot", "test_failure_history", "build_reports"):
        assert RunTable(spark, f"{root}/{table}").runs() == [1, 2, 3]
