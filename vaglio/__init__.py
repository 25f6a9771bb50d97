"""Scalable data understanding and preparation for tabular catalogues on Spark.

The package is organised by what a piece of code works on:

* :mod:`vaglio.sources` reads and writes tables (Parquet deliveries, CSV exports).
* :mod:`vaglio.functions` holds ``Column -> Column`` expressions: tolerant casts
  and derived features.
* :mod:`vaglio.operators` holds table-agnostic ``DataFrame -> DataFrame``
  operators: profiles, quality rules, missingness, duplicates, statistics,
  joins and group rates.
* :mod:`vaglio.plans` binds the operators to a music catalogue of tracks and
  artists: the cleaning job, the feature job and their reports.
* :mod:`vaglio.streaming` applies the same cleaning to deliveries as they land.

Every operator is built from Spark's own DataFrame expressions so that Catalyst
can prune columns, push filters into scans and keep the work in generated code.
"""

__version__ = "0.1.0"
