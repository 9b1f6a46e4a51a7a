"""The model-backed extraction flow, replaying a log of recorded model answers.

Steps: reduce retried calls to final outcomes, validate outlines, fall back
for failed ones, explode chunks, judge each chunk's answer, stamp provenance,
then collect triples and errors per report.  Every step is a DataFrame
transformation keyed on ``report_id``; the only wide operations are the
aggregation of calls, the chunk-to-answer join and the per-report groupings,
all hash-partitioned on the report key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripleloom.operators import calls as C
from tripleloom.operators import outlines as O
from tripleloom.operators import triples as T


@dataclass
class ModelRun:
    final_calls: DataFrame
    outlines: DataFrame
    fallback: DataFrame
    chunks: DataFrame
    judged: DataFrame
    triples: DataFrame
    stamped: DataFrame
    errors: DataFrame

    @property
    def collected(self) -> DataFrame:
        return T.collect_triples(self.stamped)

    @property
    def results(self) -> DataFrame:
        return T.summarize_documents(self.fallback, self.chunks, self.collected, self.errors)

    @property
    def report(self) -> DataFrame:
        return T.run_report(self.results, self.errors)


def recorded_model_run(model_responses: DataFrame, reports: DataFrame) -> ModelRun:
    """Assemble every intermediate table of one replayed extraction run (lazily)."""
    final_calls = C.final_model_calls(model_responses)
    outlines = O.validate_outlines(final_calls)
    fallback = O.apply_outline_fallback(outlines)
    chunks = O.explode_chunks(fallback, reports)
    judged = T.judge_chunk_answers(final_calls, chunks)
    triples = T.validate_triples(judged)
    stamped = T.stamp_provenance(triples, chunks)
    errors = T.error_ledger(fallback, chunks, judged)
    return ModelRun(final_calls, outlines, fallback, chunks, judged, triples, stamped, errors)
