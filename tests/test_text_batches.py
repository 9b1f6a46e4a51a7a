"""Python workers get long texts in small batches."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def test_long_texts_come_in_small_batches(spark):
    @pandas_udf("long")
    def in_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("a"), 1_000_000).alias("text"))
    assert texts.select(in_batch("text").alias("n")).agg(F.max("n")).head()[0] <= 8_000_000
