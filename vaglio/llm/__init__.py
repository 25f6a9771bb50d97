"""Operators that prepare text for training language models.

Each module holds one operator over any DataFrame with the columns it names, and a job of
(spark, source_dir) that applies it to a table of the source folder. Nothing else in the
library depends on this package.
"""
