"""Running numbers and totals stay exact when one group holds most of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from leaguecast.operators.ordered import ordered_blocks


def rows_with_a_hot_group(spark, hot=30_000, small=40):
    # Made-up rows: one group (with a NULL key part) holds nearly all of them.
    hot_rows = spark.range(hot).select(F.lit("D").alias("g1"), F.lit(None).cast("string").alias("g2"),
                                       ((F.col("id") * 7919) % hot).alias("t"), (F.col("id") % 3).alias("v"))
    small_rows = spark.range(small * 5).select(F.lit("E").alias("g1"), (F.col("id") % small).cast("string").alias("g2"),
                                               F.col("id").alias("t"), (F.col("id") % 2).alias("v"))
    return hot_rows.unionByName(small_rows).repartition(7)


def test_hot_group_is_split_and_numbers_match_a_window(spark):
    # Adaptive execution would merge this small input into one partition; keep the ranges apart.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        check_split_numbers(spark)
    finally:
        spark.conf.set(key, previous)


def check_split_numbers(spark):
    df = rows_with_a_hot_group(spark)
    flagged = df.withColumn("f", F.col("v") == 0)
    blocks = ordered_blocks(flagged, ("g1", "g2"), [F.col("t").asc()], sums=("v",), flags=("f",))
    got = blocks.rows.select("g1", "g2", "t", "_part", blocks.position().alias("pos"),
                             blocks.running_sum("v").alias("cum"), blocks.last_flagged("f").alias("last_f"))
    parts = got.where(F.col("g1") == "D").select("_part").distinct().count()
    assert parts > 1
    w = Window.partitionBy("g1", "g2").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = (df.withColumn("pos", F.row_number().over(w)).withColumn("cum", F.sum("v").over(running))
                .withColumn("last_f", F.max(F.when(F.col("v") == 0, F.row_number().over(w))).over(running)))
    a = sorted((r["g1"], r["g2"], r["t"], r["pos"], r["cum"], r["last_f"]) for r in got.collect())
    e = sorted((r["g1"], r["g2"], r["t"], r["pos"], r["cum"], r["last_f"]) for r in
               expected.select("g1", "g2", "t", "pos", "cum", "last_f").collect())
    assert a == e
