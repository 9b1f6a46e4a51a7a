"""Streaming validation of model call logs.

Call-log rows arrive in request order.  A chunk's final call is only known
once no later attempt can arrive, which a stream cannot see; instead each
micro-batch recomputes every report it touched from all of that report's calls
received so far, and the sinks keep, per report, the newest recomputation.
After the whole stream each report has been recomputed from all its calls,
so the sinks equal the batch run's stamped triples and error ledger.

Per micro-batch (``foreachBatch``, idempotent by batch id):

1. the raw calls are appended to ``<out>/calls/batch_id=<id>``, with a folder for each bucket of reports;
2. the calls of the touched reports are read back, from their buckets alone, and replayed through the
   batch flow (final calls, outlines, fallback, chunks, validation, stamping);
3. stamped triples, error rows and the touched report ids are written to
   ``triples``, ``errors`` and ``versions`` under the same batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tripleloom.plans.recorded import recorded_model_run
from tripleloom.sources.buckets import buckets_of, in_buckets
from tripleloom.streaming.uploads import run_query
from tripleloom.streaming.versioned import latest_per_key, read_batches, write_batch

KEY = ("report_id",)
STAMPED_COLS = ["report_id", "chunk_pos", "triple_pos", "subject", "subject_class", "predicate", "object",
                "object_class", "confidence", "unit", "value", "chunk_id", "source_file"]


def calls_so_far(spark: SparkSession, out: str, batch_id: int, reports: DataFrame, schema: StructType) -> DataFrame:
    """All stored calls of ``reports`` up to a micro-batch; buckets without any of them are not read."""
    columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
    stored = read_batches(spark, f"{out}/calls", f"{columns}, bucket int")
    stored = stored.filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets_of(reports, KEY)))
    return stored.select(*schema.names).join(reports, "report_id", "left_semi")


def answers_batch_writer(reports: DataFrame, out: str):
    """The ``foreachBatch`` function of the answer stream writing below ``out``."""
    out = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(in_buckets(batch, KEY), f"{out}/calls", batch_id, by=("bucket",))
        touched = batch.select("report_id").distinct().persist()
        calls = calls_so_far(spark, out, batch_id, touched, batch.schema)
        run = recorded_model_run(calls, reports.join(touched, "report_id", "left_semi"))
        write_batch(run.stamped.select(*STAMPED_COLS), f"{out}/triples", batch_id)
        write_batch(run.errors, f"{out}/errors", batch_id)
        write_batch(touched, f"{out}/versions", batch_id)
        touched.unpersist()

    return write


def stream_model_answers(calls: DataFrame, reports: DataFrame, out: str, checkpoint: str,
                         stop_after_batches: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the answer stream to the end of its input; returns ``(triples, errors)`` as stored.

    With ``stop_after_batches`` the query is stopped after that many
    micro-batches and started again from its checkpoint.
    """
    writer = answers_batch_writer(reports, out)

    def start(trigger):
        return (calls.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
                .trigger(**trigger).start())

    run_query(start, stop_after_batches)
    return final_answers(calls.sparkSession, out)


def final_answers(spark, out: str) -> tuple[DataFrame, DataFrame]:
    """The stored triples and error ledger: per report, the newest recomputation."""
    out = out.rstrip("/")
    versions = read_batches(spark, f"{out}/versions")
    triples = latest_per_key(read_batches(spark, f"{out}/triples"), versions, ["report_id"])
    errors = latest_per_key(read_batches(spark, f"{out}/errors"), versions, ["report_id"])
    return triples, errors
