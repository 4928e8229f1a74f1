"""Profiles of a build and comparisons of two builds."""

import pytest

from starloom.jobs import reviews
from starloom.jobs.context import StarModels
from starloom.operators.compare import changed_rows, count_changes
from starloom.operators.profile import profile_columns
from starloom.session import new_run_dir
from tests.support import assert_same_rows


@pytest.mark.parametrize("data", ["small", "odd"])
def test_profile_matches_reference_sql(spark, request, data):
    location = request.getfixturevalue(data)
    assert_same_rows(reviews.profile_star_schema(spark, location), location, reviews.PROFILE_STAR_SCHEMA_SQL)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_compared_builds_match_reference_sql(spark, request, data):
    location = request.getfixturevalue(data)
    assert_same_rows(reviews.compare_builds(spark, location), location, reviews.COMPARE_BUILDS_SQL)


def test_a_build_equals_itself(spark, small):
    build = reviews.store_models(StarModels(spark, small), ["order_items", "fct_orders", "fct_order_items"],
                                 new_run_dir(spark, "same-build"))
    result = reviews.compare_models(build, build).cache()
    assert result.filter("added_rows + removed_rows + changed_rows > 0").isEmpty()
    assert result.filter("equal_rows = 0").isEmpty()


def test_changes_keep_old_values_beside_new(spark):
    columns = "id bigint, name string, share double"
    old = spark.createDataFrame([(1, "a", 0.5), (2, None, 1.0), (3, "c", None), (4, "d", 0.1 + 0.2)], columns)
    new = spark.createDataFrame([(1, "A", 0.5), (2, None, 1.0), (4, "d", 0.3), (5, "", 2.0)], columns)
    changes = changed_rows(old, new, "id")
    rows = {r.id: r for r in changes.collect()}
    assert {k: r.change for k, r in rows.items()} == {1: "changed", 3: "removed", 5: "added"}
    assert (rows[1].old.name, rows[1].new.name, rows[1].columns) == ("a", "A", ["name"])
    assert rows[3].new is None and rows[5].old is None
    counts = {r.column_name: tuple(r)[1:] for r in count_changes(changes, old, "id").collect()}
    assert counts == {"name": (1, 1, 2, 1), "share": (1, 1, 3, 0)}


def test_profile_of_empty_and_repeated_values(spark):
    table = spark.createDataFrame([(10, "b", None), (9, "", None), (9, "B", None)], "n bigint, t string, e date")
    rows = {r.column_name: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert rows == {"n": (3, 0, 2, False, "9", "10"), "t": (3, 0, 3, True, "", "b"),
                    "e": (3, 3, 0, False, None, None)}
    empty = profile_columns(table.limit(0)).collect()
    assert [(r.row_count, r.distinct_count, r.is_unique) for r in empty] == [(0, 0, True)] * 3
