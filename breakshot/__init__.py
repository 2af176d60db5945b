"""breakshot: game-telemetry quality checks and reports on Spark.

The package judges raw JSON events against declared contracts, normalises the
valid ones with configurable rules, quarantines the rest as dead letters that
can be replayed, and computes exact daily and per-minute reports on users,
revenue and matches.  The same DataFrame operators serve batch tables and
Structured Streaming micro-batches.

Subpackages:

* ``functions`` - column expressions: strict JSON decoding, contract checks.
* ``operators`` - DataFrame -> DataFrame steps: rules, quality verdicts,
  dead letters, enrichment and reports.
* ``sources``   - topic readers and writers (Parquet dumps, files, Kafka).
* ``plans``     - batch jobs that read tables and write their outputs.
* ``streaming`` - micro-batch jobs with checkpoints and idempotent writes.
"""

from breakshot.session import configure

__all__ = ["configure"]
