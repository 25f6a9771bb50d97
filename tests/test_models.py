"""Track clusters and popularity prediction: recovering planted structure, and held-out accuracy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vaglio.plans import models


def test_clusters_recover_well_separated_groups(spark):
    rnd = random.Random(1)
    centres = [(0.0, 0.0, 0.0), (10.0, 10.0, 10.0), (-10.0, 10.0, -10.0)]
    rows = []
    for i in range(300):
        g = i % 3
        cx, cy, cz = centres[g]
        x = None if i % 17 == 0 else cx + rnd.gauss(0, 0.5)
        rows.append((i, g, x, cy + rnd.gauss(0, 0.5), cz + rnd.gauss(0, 0.5), None))
    df = spark.createDataFrame(rows, "row_id long, truth int, a double, b double, c double, empty double")
    model = models.fit_clusters(df, ["a", "b", "c", "empty"], k=3, seed=3)
    got = models.assign_clusters(df, model).join(df.select("row_id", "truth"), "row_id")
    assert got.count() == 300
    pairs = got.groupBy("truth").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    assert got.select("cluster").distinct().count() == 3


def test_regressor_beats_the_mean_on_held_out_rows(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(1500):
        x, z = rnd.uniform(0, 10), rnd.uniform(-1, 1)
        y = 3 * x + 10 * (z > 0) + rnd.gauss(0, 1)
        rows.append((i, None if i % 50 == 0 else x, z, y))
    df = spark.createDataFrame(rows, "row_id long, x double, z double, popularity double").withColumn("held_out", models.held_out())
    model = models.fit_regressor(df.where(~F.col("held_out")), ["x", "z"], "popularity")
    scored = model.transform(df).select("row_id", "popularity", "prediction", "held_out")
    err = models.held_out_error(scored).first()
    assert 200 < err["n_held_out"] < 400
    assert err["rmse"] < 0.5 * err["baseline_rmse"]


def test_cluster_job_labels_every_track(spark, small_dir):
    out = models.track_clusters(spark, small_dir, k=4)
    tracks = spark.read.parquet(f"{small_dir}/tracks.parquet")
    assert out.columns == ["row_id", "cluster"]
    assert out.count() == tracks.count()
    assert {r["cluster"] for r in out.collect()} <= set(range(4))


def test_prediction_job_scores_every_track(spark, small_dir):
    out = models.popularity_predictions(spark, small_dir)
    assert out.columns == ["row_id", "popularity", "prediction"]
    assert out.count() == spark.read.parquet(f"{small_dir}/tracks.parquet").count()
    assert out.where("prediction IS NULL").count() == 0
    bounds = out.agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    assert 0 <= bounds["lo"] <= bounds["hi"] <= 100


def test_prediction_on_held_out_rows_is_no_worse_than_the_mean(spark, small_dir):
    err = models.held_out_evaluation(spark, small_dir).first()
    assert err["n_held_out"] > 0
    assert err["rmse"] <= 1.1 * err["baseline_rmse"]
