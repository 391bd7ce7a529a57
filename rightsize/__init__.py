"""rightsize: cluster-trace analytics and resource-request prediction on Spark.

The library reads job-event traces, parses their telemetry, profiles workloads,
builds a reproducible 42-feature table, trains and evaluates models that
predict each job's CPU and memory request, scores tables or streams of new
jobs, and monitors the predictions for drift.  Every step is a DataFrame
transformation, an MLlib estimator or a Structured Streaming query.

Sub-packages:

* ``sources``   - declared schemas, table readers and writers, storage layout.
* ``functions`` - column expressions (dict-text parsing, calendar, labels).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that read the trace tables from a folder.
* ``streaming`` - checkpointed streaming jobs.
"""

__version__ = "0.1.0"
