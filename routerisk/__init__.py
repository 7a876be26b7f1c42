"""Failure-risk analytics for payment routes on Apache Spark.

- `routerisk.functions`: column expressions.
- `routerisk.sources`: table schemas and file and directory I/O.
- `routerisk.operators`: DataFrame transformations.
- `routerisk.ml`: training-set preparation, classifiers and model explanations.
- `routerisk.plans`: batch jobs and reports over a directory of tables.
- `routerisk.streaming`: incremental jobs that keep persisted tables up to date.
"""

__version__ = "0.1.0"
