"""The session settings that jobs rely on."""

import pandas as pd


def test_long_rows_reach_python_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)], "size": [int(batch["text"].str.len().sum())]})

    rows = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) as text")
    found = rows.mapInPandas(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 200
    assert max(r.size for r in found) <= 5_000_000
