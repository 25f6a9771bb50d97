"""Delivered track files: merging them into the catalogue, checking them, and what they say of popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.functions.sql import ident, in_list
from vaglio.operators.columns import is_missing_sql, numeric_fields
from vaglio.operators.drift import category_drift, number_drift
from vaglio.operators.quality import applicable
from vaglio.plans.catalogue import cast_table
from vaglio.plans.features import with_swear_ratio
from vaglio.plans.models import AUDIO_FEATURES, LYRIC_FEATURES, fit_regressor
from vaglio.plans.music import ROW_ID, TRACK_SPARSE_THRESHOLD, TRACK_TYPES, track_rules
from vaglio.plans.reports import save_and_reload, save_report
from vaglio.session import cut_lineage, output_dir, run_dir
from vaglio.sources.tables import NA_TOKENS, null_na_tokens, read_table
from vaglio.sources.versions import new_version, publish

TRACK_COLUMNS = tuple(name for name, _ in TRACK_TYPES)
#: Inputs of the popularity check.
MEASURES = LYRIC_FEATURES + AUDIO_FEATURES + ("duration_ms", "year", "month", "explicit", "stats_pageviews", "track_number")
FOLDS = 5
#: Columns whose values are compared one by one between deliveries and catalogue.
CATEGORIES = ("language", "album_type", "explicit", "modified_popularity")


def cast_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered records with ``file_name`` and all track columns cast; unreadable text gives NULL."""
    raw = null_na_tokens(read_table(spark, source_dir, "deliveries"), TRACK_COLUMNS)
    return cast_table(raw, TRACK_TYPES, strict=False, keep=("file_name",))


def merged(tracks: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged catalogue, one row per id, and the delivered records set aside for their gaps.

    The newest record of an id stands whole: delivered records are newer than
    catalogue records, and a larger ``row_id`` is newer within either. Which
    record that is comes from the keys alone, so the wide rows move once.
    """
    tokens = in_list(NA_TOKENS)
    gaps = " + ".join(f"CAST({ident(c)} IS NULL OR {ident(c)} IN {tokens} AS INT)" for c in TRACK_COLUMNS)
    sparse = F.expr(f"({gaps}) / {len(TRACK_COLUMNS)} > {TRACK_SPARSE_THRESHOLD}")
    names = ["id", ROW_ID, "file_name", *(c for c in TRACK_COLUMNS if c != "id")]
    old = tracks.withColumn("file_name", F.lit(None).cast("string")).select(F.lit(False).alias("_new"), *names)
    both = old.union(deliveries.where(~sparse).select(F.lit(True).alias("_new"), *names))
    newest = both.groupBy("id").agg(F.max(F.struct("_new", ROW_ID)).alias("_newest"))
    newest = newest.select("id", "_newest.*")
    return both.join(newest, ["id", "_new", ROW_ID], "left_semi").select(*names), deliveries.where(sparse)


def merge_deliveries(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the delivered records into the tracks, save both the result and what was set aside.

    Writes ``catalogue`` and ``set_aside`` as a new version of ``folder``, which takes the place of an earlier run's.
    """
    version = new_version(folder or output_dir(spark, "merged-deliveries"))
    catalogue, aside = merged(read_table(spark, source_dir, "tracks"), read_table(spark, source_dir, "deliveries"))
    save_report(aside, version, "set_aside")
    found = save_and_reload(catalogue, version, "catalogue")
    publish(spark, version)
    return found


def quality_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, missing fields and rule violations of each delivery file, from one pass over the records."""
    records = cast_deliveries(spark, source_dir)
    missing = " + ".join(f"CAST({is_missing_sql(records, c)} AS INT)" for c in TRACK_COLUMNS)
    broken = " + ".join(f"CAST(({rule.sql(records)}) IS NOT NULL AS INT)" for rule in applicable(records, track_rules()))
    counted = records.select("file_name", F.expr(missing).alias("_missing"), F.expr(broken).alias("_broken"))
    return counted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("_missing").alias("n_missing"), F.sum("_broken").alias("n_violations")
    )


def delivery_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each column of each delivery file is from the catalogue, to find files with other units, codes or habits."""
    tracks = cast_table(null_na_tokens(read_table(spark, source_dir, "tracks"), TRACK_COLUMNS), TRACK_TYPES, strict=False)
    records = cast_deliveries(spark, source_dir)
    numbers = [name for name, kind in numeric_fields(tracks.select(*TRACK_COLUMNS).schema) if kind != "boolean"]
    found = number_drift(records, tracks, "file_name", numbers).union(category_drift(records, tracks, "file_name", CATEGORIES))
    return found.withColumnRenamed("part", "file_name")


def cross_validated(table: DataFrame, columns: tuple[str, ...], label: str) -> DataFrame:
    """Every row of ``table`` with ``predicted`` and ``baseline`` from the rows of the other folds.

    ``table`` has a column ``fold``. The baseline is the mean label; it also
    stands in for a model where the other folds hold no rows to learn from.
    """
    sums = {r["fold"]: (r["total"], r["n"]) for r in table.groupBy("fold").agg(F.sum(label).alias("total"), F.count(label).alias("n")).collect()}
    total, n = (sum(x) for x in zip(*sums.values())) if sums else (0.0, 0)
    parts = []
    for fold, (own_total, own_n) in sorted(sums.items()):
        own = table.where(F.col("fold") == fold)
        if n > own_n:
            mean = (total - own_total) / (n - own_n)
            found = fit_regressor(table.where(F.col("fold") != fold), columns, label, depth=8).transform(own)
        else:
            mean = total / n
            found = own.withColumn("prediction", F.lit(mean))
        parts.append(found.select(*table.columns, F.col("prediction").alias("predicted"), F.lit(mean).alias("baseline")))
    if not parts:
        return table.select("*", F.lit(0.0).alias("predicted"), F.lit(0.0).alias("baseline"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def popularity_errors(scored: DataFrame) -> DataFrame:
    """Mean squared and absolute error of model and baseline per fold, and overall where ``fold`` is NULL."""
    off = {name: F.col(name) - F.col("popularity") for name in ("predicted", "baseline")}
    errors = [F.avg(x * x).alias(f"{name}_mse") for name, x in off.items()] + [F.avg(F.abs(x)).alias(f"{name}_mae") for name, x in off.items()]
    return scored.rollup("fold").agg(*errors)


def popularity_model_check(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Out-of-sample predictions of popularity for every delivered record that has one, beside the plain mean.

    Records of one id share a fold. The errors per fold and overall are saved
    as ``popularity_errors`` below ``report_dir``, by default a new folder.
    """
    records = with_swear_ratio(cast_deliveries(spark, source_dir)).where(F.col("popularity").between(0, 100))
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold")
    inputs = [F.col(c).cast("double").alias(c) for c in MEASURES]
    table = cut_lineage(records.select(ROW_ID, fold, "popularity", F.col("popularity").cast("double").alias("_label"), *inputs))
    scored = cross_validated(table, MEASURES, "_label").select(ROW_ID, "fold", "popularity", "predicted", "baseline")
    folder = report_dir or run_dir(spark, "popularity-check")
    scored = save_and_reload(scored, folder, "predictions")
    save_report(popularity_errors(scored), folder, "popularity_errors")
    return scored
