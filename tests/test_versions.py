"""Published versions of a set of tables: all at once, or not at all."""

import os

import pytest
from retailstar.sinks import versions

SCHEMA = "k long, v string, n decimal(9,2)"


def rows(tables):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in tables.items()}


def test_readers_see_the_old_set_until_all_tables_are_written(spark, scratch):
    first = {t: spark.createDataFrame([(1, t, None)], SCHEMA) for t in ("a", "b")}
    assert versions.read_version(spark, scratch) == {}
    assert versions.publish(spark, first, scratch) == 1
    # The second table can't be written, so the load stops midway.
    broken = {"a": spark.createDataFrame([(2, "a", None)], SCHEMA),
              "b": spark.createDataFrame([(2, "b", None)], SCHEMA).selectExpr("raise_error('stopped') AS k")}
    with pytest.raises(Exception, match="stopped"):
        versions.publish(spark, broken, scratch)
    assert versions.published_versions(spark, scratch) == [1]
    assert rows(versions.read_version(spark, scratch)) == rows(first)
    second = {t: spark.createDataFrame([(3, t, None)], SCHEMA) for t in ("a", "b")}
    assert versions.publish(spark, second, scratch) == 3
    assert rows(versions.read_version(spark, scratch)) == rows(second)
    assert rows(versions.read_version(spark, scratch, 1)) == rows(first)
    with pytest.raises(ValueError):
        versions.read_version(spark, scratch, 2)
    versions.register_version(spark, scratch, 1)
    assert spark.sql("SELECT a.k FROM a JOIN b USING (k)").first().k == 1


def test_changes_compare_all_columns(spark):
    def table(*r):
        return {"t": spark.createDataFrame(list(r), "k long, v string, n int")}

    got = versions.changes(table((1, None, 1), (2, "x", 1), (3, "x", 1)), table((1, None, 1), (2, "x", None), (4, "x", 1)),
                           {"t": "k"}).collect()
    assert [tuple(r) for r in got] == [("t", 3, 1, 1, 1)]
    assert [tuple(r) for r in versions.changes({}, table((1, None, 1)), {"t": "k"}).collect()] == [("t", 1, 1, 0, 0)]


def test_changes_move_hashes_and_see_a_value_change_places(spark):
    old, new = (spark.createDataFrame([r], "k long, v string, w string") for r in ((1, "x", None), (1, None, "x")))
    got = versions.changes({"t": old}, {"t": new}, {"t": "k"})
    assert [tuple(r) for r in got.collect()] == [("t", 1, 0, 1, 0)]
    assert "struct" not in got._jdf.queryExecution().optimizedPlan().toString()
