"""The catalogue jobs by name.

Each job takes a Spark session and the folder holding the delivered tables
(``tracks.parquet``, ``artists.parquet``, ``province_codes.parquet``) and returns
a DataFrame. :mod:`vaglio.__main__` runs them from the command line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vaglio.plans import analysis, cleaning, deliveries, features, history, lyrics, measures, models, network, profiling, quality

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # reading, casting and cleaning
    "csv_sink": cleaning.track_csv_round_trip,
    "csv_scan": cleaning.reload_cleaned_artists,
    "cast_date": profiling.date_columns,
    "cast_integer": profiling.integer_columns,
    "cast_double": profiling.double_columns,
    "cast_boolean": profiling.boolean_columns,
    "cast_string": profiling.text_columns,
    "parse_list": profiling.list_columns,
    "cast_category": profiling.category_columns,
    "clean_artists": cleaning.clean_artists,
    "clean_tracks": cleaning.clean_tracks,
    "select_columns": features.age_at_release_inputs,
    "drop_columns": profiling.drop_unused_track_columns,
    "drop_columns_if_exists": features.birth_year_helper_dropped,
    "select_numeric": profiling.numeric_track_columns,
    "rename_columns": profiling.language_track_counts,
    # profiles
    "table_profile": profiling.artist_profile,
    "distinct_counts": profiling.track_distinct_counts,
    "approx_distinct_counts": profiling.track_approx_distinct_counts,
    "missing_counts": profiling.track_missing_counts,
    "duplicate_rows": profiling.duplicate_tracks,
    "duplicate_rows_ignoring": profiling.duplicate_tracks_ignoring_lists,
    "value_counts": profiling.language_counts,
    "top_categories": profiling.top_provinces,
    "head_rows": profiling.first_artists,
    "sample_rows": profiling.track_sample,
    "sort_report": profiling.track_columns_by_gaps,
    "category_label": profiling.category_labels,
    "map_with_fallback": profiling.province_abbreviations,
    "category_distributions": profiling.category_distributions,
    "null_mask": profiling.artist_null_mask,
    "row_missingness": profiling.track_row_missingness,
    "sparse_rows": profiling.sparse_artists,
    "most_incomplete_rows": profiling.most_incomplete_tracks,
    # quality
    "check_in_set": quality.gender_check,
    "check_numeric_range": quality.month_check,
    "check_date": quality.birth_date_check,
    "custom_rule": quality.activity_check,
    "quality_report": quality.artist_quality_summary,
    "rule_coverage": quality.track_rule_coverage,
    "invalid_columns": quality.track_invalid_columns,
    "violation_counts": quality.track_violation_counts,
    "validate_artists": quality.validate_artists,
    "validate_tracks": quality.validate_tracks,
    # features
    "swear_ratio": features.swear_ratio,
    "aggressiveness": features.aggressiveness,
    "standardize": features.standardized_audio,
    "relative_popularity": features.relative_popularity,
    "lookup_join": features.birth_year_lookup,
    "artist_age_at_release": features.artist_age_at_release,
    "release_season": features.release_season,
    "has_collaboration": features.has_collaboration,
    "song_age": features.song_age,
    "starting_age": features.starting_age,
    "birth_year": features.birth_year,
    "artist_age": features.artist_age,
    "group_rate": features.collaboration_by_artist_key,
    "aggregate_join": features.collaboration_stats_of_artists,
    "fill_missing": features.filled_collaboration_stats,
    "artist_collab_rate": features.artist_collab_rate,
    "track_features": features.track_features,
    "artist_features": features.artist_features,
    "added_features": features.added_track_features,
    "artist_history": history.artist_history,
    # analysis
    "correlation_matrix": analysis.track_correlation_matrix,
    "correlated_pairs": analysis.track_correlated_pairs,
    "track_correlation_screen": analysis.track_correlated_pairs,
    "top_artists_by_tracks": analysis.top_artists_by_tracks,
    "tracks_by_region": analysis.tracks_by_region,
    "collab_rate_by_gender": analysis.collab_rate_by_gender,
    "popularity_by_season": analysis.popularity_by_season,
    "distinct_keys": analysis.sparse_artist_keys,
    "cascade_impact": analysis.cascade_counts,
    "sparse_artist_impact": analysis.sparse_artist_impact,
    "fill_track_gaps": measures.filled_measures,
    "unusual_tracks": measures.unusual_tracks,
    "signature_words": lyrics.signature_words,
    # learning
    "track_clustering": models.track_clusters,
    "popularity_prediction": models.popularity_predictions,
    "cluster_profile": models.track_cluster_profile,
    "cluster_count_choice": models.cluster_counts,
    "popularity_model_check": deliveries.popularity_model_check,
    # deliveries and links
    "merge_deliveries": deliveries.merge_deliveries,
    "quality_by_delivery": deliveries.quality_by_delivery,
    "delivery_drift": deliveries.delivery_drift,
    "artist_link_repair": network.artist_link_repair,
    "collaboration_network": network.collaboration_network,
    "misspelt_names": network.misspelt_names,
}
