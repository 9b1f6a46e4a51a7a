"""tripleloom: turn corpora of laboratory reports into typed knowledge triples on Spark.

The package is a set of plain DataFrame functions grouped by role:

* ``sources``   -- readers and normalisers for reports, files, ontology tables,
  direct requests and push-delivery logs, plus the sinks that publish results.
* ``functions`` -- column-expression helpers (strict JSON, lenient base64,
  Unicode-aware text helpers) that keep work inside the JVM.
* ``operators`` -- corpus-level jobs: outline validation, schema resolution,
  rule-table extraction, triple validation, quality checks and delivery analytics.
* ``plans``     -- end-to-end extraction flows composed from the operators.
* ``streaming`` -- Structured Streaming versions of the upload and answer flows.
* ``jobs``      -- one function per named job taking ``(spark, base_dir)``.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors (Arrow UDFs, foreachBatch writers) are
# shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
