"""Small single-task inputs are spread; inputs with enough partitions are left alone."""

from churnlens.operators.partitioning import spread


def test_spread_small_input(spark):
    one = spark.range(1000).coalesce(1)
    spread_out = spread(one)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))


def test_keep_split_input(spark):
    many = spark.range(1000).repartition(20)
    assert spread(many) is many
    few = spark.range(1000).repartition(spark.sparkContext.defaultParallelism)
    assert spread(few) is few
