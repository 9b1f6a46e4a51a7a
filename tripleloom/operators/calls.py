"""Logged model calls: reducing retries to one final outcome per call key.

A call key is ``(report_id, stage, chunk_pos)``; ``chunk_pos`` is null for
outline calls.  Retried calls log one row per attempt and a log may hold exact
copies of a row.  One aggregation per key picks the highest attempt as the
final outcome; copies share an attempt and so are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

CALL_KEY = ["report_id", "stage", "chunk_pos"]


def final_model_calls(calls: DataFrame) -> DataFrame:
    """One row per call key with its final attempt's answer or error.

    ``failed`` is true when the final attempt has an error or no response;
    ``total_latency_ms`` sums the latency of each distinct attempt once.
    The aggregation is map-side combinable and never holds more than the
    attempts of one key.
    """
    final = F.max_by(F.struct("response", "error"), F.struct("attempt", "response_id"))
    attempts = F.array_distinct(F.collect_set(F.struct("attempt", "latency_ms")))
    agg = calls.groupBy(*CALL_KEY).agg(
        F.max("attempt").alias("attempts"),
        final.alias("_final"),
        F.min("requested_at").alias("first_requested_at"),
        F.aggregate(attempts, F.lit(0).cast("bigint"),
                    lambda acc, a: acc + a["latency_ms"].cast("bigint")).alias("total_latency_ms"),
    )
    resp, err = F.col("_final.response"), F.col("_final.error")
    return agg.select(
        *CALL_KEY, F.col("attempts").cast("int").alias("attempts"),
        (err.isNotNull() | resp.isNull()).alias("failed"),
        resp.alias("response"), err.alias("error"),
        "first_requested_at", "total_latency_ms",
    )


def model_call_stats(final_calls: DataFrame) -> DataFrame:
    """Per stage, outcome and final error: calls, retried calls, attempts, mean latency."""
    outcome = F.when(F.col("failed"), "failed").otherwise("answered")
    err = F.when(F.col("failed"), F.col("error"))
    return (final_calls.select("stage", outcome.alias("outcome"), err.alias("error"), "attempts",
                               "total_latency_ms")
            .groupBy("stage", "outcome", "error")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("attempts") > 1).alias("retried"),
                 F.sum("attempts").cast("bigint").alias("attempts"),
                 F.avg("total_latency_ms").alias("mean_latency_ms")))


# Final outcome per call key stated as SQL over ``model_responses`` (DuckDB dialect).
FINAL_MODEL_CALLS_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_responses),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, stage, chunk_pos
                               ORDER BY attempt DESC, response_id DESC) AS rn
  FROM d),
lat AS (
  SELECT report_id, stage, chunk_pos, SUM(latency_ms) AS total_latency_ms, MIN(requested_at) AS first_requested_at
  FROM (SELECT DISTINCT report_id, stage, chunk_pos, attempt, latency_ms, requested_at FROM d)
  GROUP BY ALL)
SELECT f.report_id, f.stage, f.chunk_pos, f.attempt AS attempts,
       (f.error IS NOT NULL OR f.response IS NULL) AS failed, f.response, f.error,
       l.first_requested_at, l.total_latency_ms
FROM ranked f JOIN lat l
  ON f.report_id = l.report_id AND f.stage = l.stage AND f.chunk_pos IS NOT DISTINCT FROM l.chunk_pos
WHERE f.rn = 1
"""

MODEL_CALL_STATS_SQL = f"""
WITH f AS ({FINAL_MODEL_CALLS_SQL})
SELECT stage, CASE WHEN failed THEN 'failed' ELSE 'answered' END AS outcome,
       CASE WHEN failed THEN error END AS error, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE attempts > 1) AS retried, SUM(attempts) AS attempts,
       AVG(total_latency_ms) AS mean_latency_ms
FROM f GROUP BY ALL
"""
