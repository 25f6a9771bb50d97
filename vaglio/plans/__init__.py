"""Jobs over a music catalogue of tracks, artists and province codes.

Each public job takes a Spark session and the folder that holds the delivered
Parquet tables (``tracks``, ``artists``, ``province_codes``) and returns a
DataFrame; jobs that save files also write them. Table-agnostic logic lives in
:mod:`vaglio.operators` and :mod:`vaglio.functions`; what is specific to music
(column types, rules, thresholds) lives in :mod:`vaglio.plans.music`.
"""
