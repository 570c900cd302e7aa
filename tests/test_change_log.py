from flatscope.streaming.change_log import newest_rows, write_changes


def test_rows_of_a_single_batch_are_not_shuffled(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    write_changes(first, scratch, 0)
    rows = newest_rows(spark, scratch, "id", first.schema)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, rows.collect())) == [(1, "a"), (2, "b")]
    write_changes(spark.createDataFrame([(2, "c")], first.schema), scratch, 1)
    assert sorted(map(tuple, newest_rows(spark, scratch, "id", first.schema).collect())) == [(1, "a"), (2, "c")]
