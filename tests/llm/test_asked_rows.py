"""Rows that a map of hashed keys lets through."""

from lineworks.llm.asked_rows import likely_asked, surely_not_asked


def test_no_asked_row_is_lost_and_few_others_stay(spark):
    rows = spark.range(100_000).selectExpr("if(id = 5, null, id * 7919 - 1000) id", "'x' bits")
    asked = spark.range(0, 100_000, 50).selectExpr("if(id = 0, null, id * 7919 - 1000) key")
    found = [r.id for r in likely_asked(rows, "id", asked).collect()]
    assert {None, *(i * 7919 - 1000 for i in range(50, 100_000, 50))} <= set(found)
    assert len(found) < 2100
    assert likely_asked(rows, "id", asked.limit(0)).isEmpty()


def test_rows_are_not_shuffled(spark):
    plan = likely_asked(spark.range(10).toDF("id"), "id", spark.range(3).toDF("key"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_row_is_either_likely_asked_or_surely_not(spark):
    rows = spark.range(1000).selectExpr("if(id < 2, null, id) id")
    asked = spark.range(0, 1000, 5).selectExpr("if(id = 0, null, id) key")
    sides = [[r.id for r in f(rows, rows["id"], asked).collect()] for f in (likely_asked, surely_not_asked)]
    assert sorted(sides[0] + sides[1], key=str) == sorted([None, None, *range(2, 1000)], key=str)
    assert not set(sides[1]) & {None, *range(5, 1000, 5)}
