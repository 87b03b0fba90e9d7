"""keyfit: keyed table integration and many-outcome penalized regression on Spark.

The library joins per-subject tables on a shared key, separates subjects with
outcomes (training) from subjects without (scoring), encodes categorical columns,
and fits cross-validated lasso, ridge, multi-response lasso and least squares
models for many outcomes at once.  Every public function takes and returns Spark
DataFrames; column roles are passed by name.

Sub-packages:

- ``sources``   reading study tables with declared schemas, lab files with
                quarantine, CSV sinks and staged tables.
- ``operators`` joins, cohorts, folds and key-quality reports.
- ``functions`` categorical levels, dummy terms, design assembly, summaries.
- ``plans``     distributed moments, path solvers, cross-validation, selection,
                scoring and the end-to-end prediction jobs.
- ``streaming`` scoring newly arriving subject rows with a fitted model.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]
