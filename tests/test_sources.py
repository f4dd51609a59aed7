import datetime
import glob
import os

import pytest
from stockcast.sources.layers import read_layer, sample_layer, write_layer

# Made-up raw sales with awkward text: spaces, quotes, commas, line breaks,
# empty text, NULLs, NaN and ids with leading zeros.
ODD = [
    (" 2023-01-01 ", "007", "P00000001 ", 1, float("nan"), None, "", 1.5, "x.csv"),
    ("01/02/2023", "T1", "P1", None, 2.0, 1, None, None, "x.csv"),
    ("2023-01-03", "T1", "P1", -4, 3.0, 0, 'say "hi", then\nleave', float("nan"), "y.csv"),
    ("2023-01-03", "T1", "P1", -4, 3.0, 0, 'say "hi", then\nleave', float("nan"), "y.csv"),
    (None, "T1", "P1", 0, None, 0, "  padded  ", 0.0, "y.csv"),
    ("2023-01-04", "T1", "P1", 5, 1.0, 0, "x" * 5000 + ",;\\", 5.0, "z.csv"),
]


def test_write_layer_replaces_and_sample_reads_first_files(spark, scratch):
    df = spark.range(100).repartition(10)
    write_layer(df, f"{scratch}/layer")
    write_layer(df, f"{scratch}/layer")
    assert read_layer(spark, f"{scratch}/layer").count() == 100
    sample = sample_layer(spark, f"{scratch}/layer", max_files=3)
    files = sorted(glob.glob(f"{scratch}/layer/*.parquet"))[:3]
    assert sample.count() == sum(spark.read.parquet(f).count() for f in files)
    with pytest.raises(Exception):
        sample_layer(spark, f"{scratch}/missing")
