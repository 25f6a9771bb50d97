"""Learning on the catalogue: track clusters and popularity prediction.

Both start from one model table with a row per track row: the lyric and audio
measures of the cleaned tracks, the per-track features, and the artist's age
at release from a per-key aggregate of the artists (so repeated artist records
never multiply tracks). Missing measures are filled with the column mean
(one distributed aggregate), features are standardized, and the models are
Spark MLlib estimators, so fitting is a sequence of distributed passes whose
shuffles carry only per-cluster or per-tree-node statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.functions import features as fx
from vaglio.operators.columns import col
from vaglio.operators.joins import salted_join
from vaglio.plans.catalogue import cleaned_artists, cleaned_tracks
from vaglio.plans.features import with_aggressiveness, with_calendar_features, with_swear_ratio
from vaglio.plans.music import CATALOGUE_AS_OF, ROW_ID

# Measures of the lyrics and of the audio that describe a track.
LYRIC_FEATURES = ("n_tokens", "tokens_per_sent", "char_per_tok", "lexical_density", "avg_token_per_clause", "swear_ratio")
AUDIO_FEATURES = ("bpm", "centroid", "rolloff", "flux", "flatness", "spectral_complexity", "pitch", "loudness")
# Further inputs of the popularity model; popularity itself and ranks derived from it are left out.
CONTEXT_FEATURES = ("aggressiveness", "duration_ms", "song_age", "artist_age_at_release", "has_collaboration", "explicit_flag")

CLUSTER_FEATURES = LYRIC_FEATURES + AUDIO_FEATURES
# Measures that describe a cluster, and that the choice of a number of clusters is based on.
PROFILE_MEASURES = ("tokens_per_sent", "char_per_tok", "lexical_density", "avg_token_per_clause") + AUDIO_FEATURES
POPULARITY_FEATURES = LYRIC_FEATURES + AUDIO_FEATURES + CONTEXT_FEATURES

# Rows held out when the popularity model is evaluated: one bucket of this many, chosen by a hash of the row id.
HELD_OUT_BUCKETS = 5


def model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per track row with every model input as a double (NULL where unknown).

    The artist birth year comes from a per-key aggregate of the artists, so a
    key held by two artist records still gives one row per track; an artist
    key with very many tracks is joined over many tasks (see
    :func:`~vaglio.operators.joins.salted_join`).
    """
    cleaned = cleaned_tracks(spark, source_dir)
    tracks = with_calendar_features(with_aggressiveness(with_swear_ratio(cleaned)), CATALOGUE_AS_OF)
    births = (
        cleaned_artists(spark, source_dir)
        .groupBy(col("id_author").alias("_key"))
        .agg(F.min(fx.birth_year(col("birth_date"))).alias("_birth_year"))
    )
    joined = salted_join(tracks, births, [("id_artist", "_key")], "left", ROW_ID)
    derived = {
        "artist_age_at_release": col("year") - F.col("_birth_year"),
        "explicit_flag": col("explicit").cast("int"),
    }
    inputs = [
        (derived[c] if c in derived else col(c)).cast("double").alias(c)
        for c in POPULARITY_FEATURES
    ]
    return joined.select(col(ROW_ID).alias(ROW_ID), col("popularity").alias("popularity"), *inputs)


def _prepared(columns: Sequence[str]) -> list:
    """Stages that fill gaps with the mean, assemble a vector and standardize it."""
    filled = [f"_filled_{c}" for c in columns]
    return [
        Imputer(inputCols=list(columns), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="_raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def _without_empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns that hold at least one value; a column with none cannot be filled or scaled."""
    counts = df.agg(*[F.count(col(c)).alias(c) for c in columns]).first()
    return [c for c in columns if counts[c] > 0]


def fit_clusters(df: DataFrame, columns: Sequence[str], k: int = 6, seed: int = 11, max_iter: int = 20) -> PipelineModel:
    """Fit k-means on the standardized ``columns`` of ``df`` (gaps filled with the mean)."""
    usable = _without_empty_columns(df, columns)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[*_prepared(usable), kmeans]).fit(cached)
    finally:
        cached.unpersist()


def assign_clusters(df: DataFrame, model: PipelineModel, row_id: str = ROW_ID) -> DataFrame:
    """``row_id, cluster`` for every row of ``df``."""
    return model.transform(df).select(col(row_id).alias(row_id), F.col("cluster").cast("int").alias("cluster"))


def held_out(row_id: str = ROW_ID, buckets: int = HELD_OUT_BUCKETS):
    """True for the rows kept out of training: one hash bucket of ``buckets``."""
    return F.pmod(F.xxhash64(col(row_id)), F.lit(buckets)) == 0


def fit_regressor(
    df: DataFrame, columns: Sequence[str], label: str, seed: int = 13, trees: int = 20, depth: int = 6
) -> PipelineModel:
    """Fit a random forest for ``label`` on the standardized ``columns`` of the rows of ``df`` that have a label."""
    usable = _without_empty_columns(df, columns)
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction", numTrees=trees, maxDepth=depth, seed=seed
    )
    train = df.where(col(label).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[*_prepared(usable), forest]).fit(train)
    finally:
        train.unpersist()


def cluster_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """``row_id`` and the measures that clusters are built from, for every track row (NULL where unknown)."""
    tracks = with_swear_ratio(cleaned_tracks(spark, source_dir))
    return tracks.select(col(ROW_ID), *[col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])


def track_clusters(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Every track row with its cluster of lyric and audio features: ``row_id, cluster``."""
    table = cluster_table(spark, source_dir)
    return assign_clusters(table, fit_clusters(table, CLUSTER_FEATURES, k))


def track_cluster_profile(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    """Size and mean measures of each cluster of :func:`track_clusters`, in the measures' own units.

    Gaps that were filled for the clustering do not count towards a mean.
    """
    table = cluster_table(spark, source_dir)
    placed = fit_clusters(table, CLUSTER_FEATURES, k).transform(table)
    means = [F.avg(col(c)).alias(c) for c in PROFILE_MEASURES]
    return placed.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("n_tracks"), *means)


def _standardized(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One vector ``features`` per row: z-scores by the population deviation, 0 for gaps and constant columns."""
    moments = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c) for c in columns]).first()
    scores = [
        F.coalesce((F.col(c) - moments[c]["mean"]) / moments[c]["sd"], F.lit(0.0)).alias(c) if moments[c]["sd"] else F.lit(0.0).alias(c)
        for c in columns
    ]
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df.select(*scores)).select("features")


def _squared_error(placed: DataFrame, centres: list) -> float:
    """Sum of squared distances to the centres, from the sums of each cluster."""
    found = placed.groupBy("prediction").agg(Summarizer.metrics("count", "sum", "normL2").summary(F.col("features")).alias("s"))
    total = 0.0
    for row in found.collect():  # one row per cluster
        centre, s = centres[row["prediction"]], row["s"]
        total += float((s["normL2"].toArray() ** 2 - 2 * centre * s["sum"].toArray() + s["count"] * centre**2).sum())
    return total


def cluster_counts(spark: SparkSession, source_dir: str, counts: Sequence[int] = range(2, 11), starts: int = 2) -> DataFrame:
    """How tight and how well separated track clusters are for each number of them: ``k, sse, silhouette``.

    Each number is tried from several starts and the tightest result counts.
    """
    measures = cleaned_tracks(spark, source_dir).select(*[col(c) for c in PROFILE_MEASURES])
    table = _standardized(measures, PROFILE_MEASURES).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for k in counts:
            tried = [KMeans(k=k, seed=seed, maxIter=30).fit(table) for seed in range(starts)]
            model = min(tried, key=lambda m: m.summary.trainingCost)
            placed = model.transform(table)
            single = len({tuple(c) for c in model.clusterCenters()}) < 2
            silhouette = 0.0 if single else ClusteringEvaluator().evaluate(placed)
            rows.append((k, _squared_error(placed, model.clusterCenters()), silhouette))
    finally:
        table.unpersist()
    return spark.createDataFrame(rows, "k int, sse double, silhouette double")


def labelled(table: DataFrame) -> DataFrame:
    """The rows with a usable popularity (0 to 100) and that popularity as the double ``_label``."""
    return table.where(F.col("popularity").between(0, 100)).withColumn("_label", F.col("popularity").cast("double"))


def popularity_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every track row with its predicted popularity: ``row_id, popularity, prediction``.

    The forest is trained on every row with a popularity between 0 and 100
    and scores every row, those without a usable popularity included.
    :func:`held_out_evaluation` evaluates the same model on rows it never saw.
    """
    table = model_table(spark, source_dir)
    model = fit_regressor(labelled(table), POPULARITY_FEATURES, "_label")
    return model.transform(table).select(ROW_ID, "popularity", "prediction")


def held_out_evaluation(spark: SparkSession, source_dir: str, buckets: int = HELD_OUT_BUCKETS) -> DataFrame:
    """One row: the popularity model's error on held-out rows, and that of predicting the training mean.

    The model is trained without one hash bucket of ``buckets`` (chosen by
    the row id, so the split is repeatable) and scored on that bucket.
    """
    table = model_table(spark, source_dir).withColumn("held_out", held_out(ROW_ID, buckets))
    model = fit_regressor(labelled(table).where(~F.col("held_out")), POPULARITY_FEATURES, "_label")
    scored = model.transform(labelled(table)).select(ROW_ID, "popularity", "prediction", "held_out")
    return held_out_error(scored)


def held_out_error(predictions: DataFrame, label: str = "popularity") -> DataFrame:
    """One row: root mean squared error on the held-out rows, and that of predicting the training mean."""
    train_mean = predictions.where(~F.col("held_out") & col(label).isNotNull()).agg(F.avg(col(label)).alias("_mean"))
    scored = predictions.where(F.col("held_out") & col(label).isNotNull()).crossJoin(F.broadcast(train_mean))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - col(label), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - col(label), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("n_held_out"),
    )
