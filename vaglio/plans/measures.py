"""The lyric and audio measures of the tracks: filling their gaps and finding unusual combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaglio.operators.imputation import fill_gaps
from vaglio.operators.outliers import unusual_rows
from vaglio.plans.catalogue import cast_tracks_of
from vaglio.plans.music import ROW_ID

LYRIC_MEASURES = ("tokens_per_sent", "char_per_tok", "lexical_density", "avg_token_per_clause")
AUDIO_MEASURES = ("bpm", "centroid", "rolloff", "flux", "rms", "zcr", "flatness", "spectral_complexity", "pitch", "loudness")
#: Median and 99.9 % quantile of the chi-squared distribution with ten degrees of freedom, one for each audio measure.
ORDINARY_DISTANCE, UNUSUAL_DISTANCE = 9.342, 29.588


def filled_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every track row with all fourteen measures, gaps estimated from the measures that are known."""
    return fill_gaps(cast_tracks_of(spark, source_dir), LYRIC_MEASURES + AUDIO_MEASURES, keep=(ROW_ID,))


def unusual_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each track's combination of audio measures is from the ordinary ones, and whether that is unusual."""
    return unusual_rows(cast_tracks_of(spark, source_dir), AUDIO_MEASURES, (ROW_ID,), ORDINARY_DISTANCE, UNUSUAL_DISTANCE)
