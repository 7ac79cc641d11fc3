from pyspark.sql import functions as F

from taxilane.operators.layout import enough_partitions, fence, spread


def test_fence_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, 3.5)], "k int, `odd name` string, v double")
    fenced = fence(df)
    assert fenced.columns == df.columns and fenced.schema == df.schema
    assert sorted(fenced.collect(), key=str) == sorted(df.collect(), key=str)


def test_fence_stops_filter_inlining(spark):
    df = fence(spark.range(10).withColumn("x", F.col("id") * 2)).where(F.col("x") > 4)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")


def test_spread_only_widens_narrow_inputs(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, slots * 2)
    assert spread(narrow).rdd.getNumPartitions() == slots
    assert spread(wide) is wide


def test_spread_leaves_inputs_that_keep_most_slots_busy(spark):
    busy = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism - 1)
    assert spread(busy) is busy


def test_shuffles_grow_with_the_splits_of_their_input(spark):
    name, split = "spark.sql.shuffle.partitions", spark.range(0, 1000, 1, 50)
    before = spark.conf.get(name)
    with enough_partitions(split, split):
        assert int(spark.conf.get(name)) >= 2 * 50
    assert spark.conf.get(name) == before
    with enough_partitions(spark.range(0, 10, 1, 1)):
        assert spark.conf.get(name) == before
