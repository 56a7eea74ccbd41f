"""Surrogate ids stay complete and unique however the plan around them is executed."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripwright.operators.ids import with_surrogate_ids


def test_ids_survive_a_partitioned_write_of_many_partitions(spark, tmp_path):
    n = 200_000
    rows = (spark.range(n).withColumnRenamed("id", "n").withColumn("k", F.pmod(F.xxhash64("n"), F.lit(997)))
            .repartition(40, "k").withColumn("text", F.concat(F.lit("row-"), F.col("n").cast("string"))))
    ids = with_surrogate_ids(rows, 41, order=["k", "n"], ordered=True)
    target = str(tmp_path / "out")
    (ids.withColumn("bucket", F.pmod(F.col("id"), F.lit(13))).write.mode("overwrite")
     .partitionBy("bucket").parquet(target))
    back = spark.read.parquet(target)
    assert back.count() == n
    stats = back.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
    assert tuple(stats) == (42, 41 + n, n)


def test_ordered_ids_follow_the_order(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    got = {r["v"]: r["id"] for r in with_surrogate_ids(rows, 10, order=["k"], ordered=True).collect()}
    assert got == {"a": 11, "b": 12, "c": 13}
