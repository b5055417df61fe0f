"""Copies of a line are removed without moving the loads that have none."""

from pyspark.sql import functions as F

from leaguecast.operators.staging import loads_with_copies, without_copies


def test_only_loads_with_copies_are_compared(spark):
    # Made-up lines: load 2 holds line 70 twice, load 3 has gaps and a high number but no copy.
    lines = [(1, n) for n in range(1, 200)] + [(2, 69), (2, 70), (2, 70)] + [(3, 1), (3, 64), (3, 65), (3, 1 << 40)]
    rows = spark.createDataFrame(lines, "file_id long, line_no long")
    assert [r[0] for r in loads_with_copies(rows).collect()] == [2]
    compared = []

    def once(part):
        compared.extend(r["file_id"] for r in part.collect())
        return part.distinct()

    kept = without_copies(rows, lambda part: part.withColumn("x", F.lit(1)), once)
    assert sorted((r["file_id"], r["line_no"]) for r in kept.collect()) == sorted(set(lines))
    assert set(compared) == {2}
