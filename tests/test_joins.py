from boletim.operators.joins import checked, counts_at_most, left_join_keyed, sized_broadcast


def test_left_join_keyed_matches_a_plain_left_join(spark):
    left = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "d")] + [(None, f"n{i}") for i in range(50)],
        "k long, v string",
    )
    right = spark.createDataFrame([(1, 10), (1, 11), (3, 30), (None, 99)], "k long, w long")
    got = sorted(map(tuple, left_join_keyed(left, right, "k").select("k", "v", "w").collect()), key=repr)
    want = sorted(map(tuple, left.join(right, "k", "left").select("k", "v", "w").collect()), key=repr)
    assert got == want

    other = right.withColumnRenamed("k", "id")
    got = sorted(map(tuple, left_join_keyed(left, other, "k", "id").collect()), key=repr)
    want = sorted(map(tuple, left.join(other, left["k"] == other["id"], "left").collect()), key=repr)
    assert got == want


def test_null_keys_are_spread_over_tasks(spark):
    # Made-up facts where most rows have no key.
    left = spark.range(20000).selectExpr("CASE WHEN id % 10 = 0 THEN id END AS k", "id AS v")
    right = spark.range(0, 20000, 10).selectExpr("id AS k", "id * 2 AS w")
    joined = left_join_keyed(left, right, "k")
    sizes = joined.rdd.glom().map(len).collect()
    assert sum(sizes) == 20000
    assert max(sizes) < 0.5 * 20000


def test_size_checks(spark):
    small = spark.range(10)
    assert counts_at_most({"a": small, "b": spark.range(100)}, 50) == {"a": True, "b": False}
    marked = checked(small, True)
    assert sized_broadcast(marked) is marked
    assert "broadcast" in sized_broadcast(spark.range(5))._jdf.queryExecution().analyzed().toString().lower()
