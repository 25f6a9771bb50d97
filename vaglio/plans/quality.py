"""Quality checks of the cast catalogue: rules, reports, coverage and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.operators import quality
from vaglio.operators.quality import CustomRule, QualityReport
from vaglio.plans.catalogue import cast_tracks_of, cleaned_artists
from vaglio.plans.music import CATALOGUE_AS_OF, ROW_ID, TRACK_DUPLICATE_IGNORE, artist_rules, track_rules
from vaglio.plans.reports import save_report
from vaglio.session import run_dir


def artist_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> QualityReport:
    """The quality report of the cleaned artists under the seven artist rules."""
    return quality.quality_report(cleaned_artists(spark, source_dir), artist_rules(as_of), ROW_ID)


def track_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> QualityReport:
    """The quality report of the cast tracks; duplicates ignore the two word lists."""
    return quality.quality_report(
        cast_tracks_of(spark, source_dir), track_rules(as_of), ROW_ID, TRACK_DUPLICATE_IGNORE
    )


def artist_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artist quality report as ``section, item, n`` rows."""
    return artist_report(spark, source_dir).summary()


def save_quality_report(report: QualityReport, folder: str, coverage: DataFrame | None = None) -> None:
    """Write the summary (missing counts, duplicate count, unvalidated columns, violation counts) and the repeated rows."""
    save_report(report.summary(), folder, "quality_summary")
    save_report(report.duplicate_rows, folder, "duplicate_rows")
    if coverage is not None:
        save_report(coverage, folder, "rule_coverage")


def validate_artists(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every violation of the seven artist rules; the report summary is saved alongside."""
    report = artist_report(spark, source_dir)
    save_quality_report(report, report_dir or run_dir(spark, "validate-artists"))
    return report.invalid


def validate_tracks(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every violation of the 29 active track rules; summary and rule coverage are saved alongside."""
    report = track_report(spark, source_dir)
    save_quality_report(report, report_dir or run_dir(spark, "validate-tracks"), track_rule_coverage(spark, source_dir))
    return report.invalid


def track_rule_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track columns without a rule, and rules that name no track column."""
    columns = cast_tracks_of(spark, source_dir).columns
    return quality.rule_coverage(spark, columns, track_rules(), exclude=[ROW_ID])


def track_invalid_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track columns with at least one violation."""
    return quality.invalid_columns(track_report(spark, source_dir).invalid)


def track_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per track column, split into too small and too large."""
    return quality.violation_counts(track_report(spark, source_dir).invalid)


def gender_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist rows whose gender is not exactly M or F, missing included."""
    return quality.violations(cleaned_artists(spark, source_dir), [quality.InSet("gender", ("M", "F"))], ROW_ID)


def month_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track rows whose month is outside 1 to 12."""
    return quality.violations(cast_tracks_of(spark, source_dir), [quality.NumericRange("month", 1, 12)], ROW_ID)


def birth_date_check(spark: SparkSession, source_dir: str, as_of: dt.date | None = CATALOGUE_AS_OF) -> DataFrame:
    """Artist rows born before 1920 or after ``as_of``."""
    rule = quality.DateRange("birth_date", dt.date(1920, 1, 1), as_of)
    return quality.violations(cleaned_artists(spark, source_dir), [rule], ROW_ID)


def starts_before_birth(df: DataFrame):
    """A row rule: activity that starts before birth; no result when a date is missing."""
    return F.when(F.col("active_start") < F.col("birth_date"), F.lit("starts before birth"))


def activity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist rows whose activity starts before their birth."""
    rule = CustomRule("active_start", starts_before_birth)
    return quality.violations(cleaned_artists(spark, source_dir), [rule], ROW_ID)
