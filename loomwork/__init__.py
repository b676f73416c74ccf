"""loomwork: table cleaning, profiling, learning and matrix jobs expressed as Spark DataFrame plans.

Subpackages:

- ``functions``: reusable column expressions (strict number parsing, release years, quote-aware
  splitting, reproducible hash splits, array arithmetic) that stay inside whole-stage codegen.
- ``sources``: readers for the raw tables with explicit schemas, parsers for the labelled page and
  sparse point text formats, and sinks (tables, quarantine, CSV and text lines).
- ``operators``: table-level jobs: profiling, rating events, features, metrics, linear models by
  gradient descent, naive Bayes, trees, matrix factorization, vectors and distributed matrices.
- ``plans``: named end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
- ``streaming``: Structured Streaming jobs that keep rating tables up to date and survive restarts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
