"""The corpus pipeline on rows that share an identifier or have none."""

import random
from collections import Counter

import corpus_pipeline


def test_rows_are_told_apart_without_unique_identifiers(spark, tmp_path):
    """Made-up documents: one row three times, and clean, copied and leaked ones without an identifier."""
    rng = random.Random(4)
    clean, leaked, again, *others = [" ".join("".join(rng.choices("abcdeilnorst", k=6)) for _ in range(40)) for _ in range(12)]
    rows = [(7, again, "a")] * 3 + [(None, clean, "a")] * 2 + [(None, leaked, "a")] + [(20 + i, t, "a") for i, t in enumerate(others)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, source string"),
        "benchmark": spark.createDataFrame([("item", leaked)], "item_id string, text string"),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "text", "source", "copy"]
    assert Counter(r["text"] for r in mix.collect()) == Counter([clean, again, *others])
