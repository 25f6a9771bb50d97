"""Merging deliveries, repairing artist links, the collaboration network and type inference on small made-up rows."""

import itertools

from vaglio.plans import deliveries, models, network
from vaglio.plans.deliveries import TRACK_COLUMNS
from vaglio.sources.csv import column_types, read_csv_inferred


def _records(spark, rows, extra=""):
    """Full track records; ``rows`` gives row_id, id, title, how many fields are missing, and the extra values."""
    names = [c for c in TRACK_COLUMNS if c not in ("id", "title")]
    full = [(r[0], r[1], r[2], *(["NA"] * r[3] + ["1"] * (len(names) - r[3])), *r[4:]) for r in rows]
    return spark.createDataFrame(full, "row_id long, id string, title string, " + ", ".join(f"{n} string" for n in names) + extra)


def test_newest_whole_record_of_each_id_stands_and_sparse_deliveries_are_set_aside(spark):
    tracks = _records(spark, [(1, "a", "old", 0), (2, "a", "newer", 0), (9, "b", "kept", 20), (3, "c", "kept too", 0)])
    delivered = _records(
        spark, [(1, "a", "delivered", 0, "f1"), (0, "a", "first", 0, "f1"), (5, "c", "gaps", 14, "f2"), (6, "d", "new", 13, "f2")], ", file_name string"
    )
    catalogue, aside = deliveries.merged(tracks, delivered)
    assert {(r["id"], r["title"], r["file_name"]) for r in catalogue.collect()} == {
        ("a", "delivered", "f1"), ("b", "kept", None), ("c", "kept too", None), ("d", "new", "f2")}
    assert [(r["id"], r["file_name"]) for r in aside.collect()] == [("c", "f2")]


def test_delivery_quality_covers_every_record(spark, small_dir):
    found = deliveries.quality_by_delivery(spark, small_dir).collect()
    assert sum(r["n_records"] for r in found) == spark.read.parquet(f"{small_dir}/deliveries.parquet").count()
    assert all(r["n_missing"] is not None and r["n_violations"] is not None for r in found)


def test_broken_links_are_repaired_only_where_one_key_fits(spark):
    artists = spark.createDataFrame([("ART1",), ("ART1",), ("Art2",), ("ART2",), (None,)], "id_author string")
    keys = ["ART1", " art1 ", "art2", "ART9", None]
    tracks = spark.createDataFrame(list(enumerate(keys)), "row_id long, id_artist string")
    found = {r["row_id"]: (r["status"], r["id_author"]) for r in network.broken_links(tracks, artists).collect()}
    assert found == {1: ("repairable", "ART1"), 2: ("ambiguous", None), 3: ("unknown", None), 4: ("missing", None)}


def test_influence_equals_a_plain_power_iteration(spark):
    credits = [("a", "b, c"), ("a", "b ,b,"), ("d", " a"), ("e", "f"), ("alone", None), (None, "g"), ("g", "g")]
    tracks = spark.createDataFrame(credits, "name_artist string, featured_artists string")
    rows = [{"a", "b", "c"}, {"a", "b"}, {"a", "d"}, {"e", "f"}]
    names = sorted(set().union(*rows))
    weight = {(x, y): sum({x, y} <= r for r in rows) for x, y in itertools.permutations(names, 2)}
    total = {x: sum(weight[x, y] for y in names if y != x) for x in names}
    rank = dict.fromkeys(names, 1 / len(names))
    for _ in range(300):
        rank = {x: 0.15 / len(names) + 0.85 * sum(rank[y] * weight[x, y] / total[y] for y in names if y != x) for x in names}
    found = {r["artist"]: r for r in network.partners(tracks).collect()}
    assert sorted(found) == names
    for x in names:
        assert found[x]["n_partners"] == sum(weight[x, y] > 0 for y in names if y != x)
        assert found[x]["n_tracks"] == sum(x in r for r in rows)
        assert abs(found[x]["influence"] / rank[x] - 1) < 0.01
    assert abs(sum(r["influence"] for r in found.values()) - 1) < 1e-9


def test_a_network_without_partners_is_empty(spark):
    tracks = spark.createDataFrame([("a", None), (None, None)], "name_artist string, featured_artists string")
    assert network.partners(tracks).count() == 0


def test_types_come_from_every_value_of_a_file(spark, tmp_path):
    lines = [f"{i},{i}.5,True,{i},," for i in range(500)] + ["NA, 7 ,false,x,,2020-01-01"]
    (tmp_path / "mixed.csv").write_text("whole,part,flag,late,none,day\n" + "\n".join(lines) + "\n")
    found = {r["column_name"]: (r["position"], r["data_type"], r["non_null"]) for r in column_types(read_csv_inferred(spark, str(tmp_path / "mixed.csv"))).collect()}
    assert found == {"whole": (1, "bigint", 500), "part": (2, "double", 501), "flag": (3, "boolean", 501),
                     "late": (4, "string", 501), "none": (5, "double", 0), "day": (6, "string", 1)}


def test_cluster_profile_describes_the_registered_clusters(spark, small_dir):
    sizes = {r["cluster"]: r["count"] for r in models.track_clusters(spark, small_dir).groupBy("cluster").count().collect()}
    profile = {r["cluster"]: r["n_tracks"] for r in models.track_cluster_profile(spark, small_dir).collect()}
    assert profile == sizes


def test_model_beats_the_mean_where_popularity_follows_a_measure(spark):
    rows = [(i, i % 5, float(i * 37 % 100), float(i * 37 % 100)) for i in range(1000)]
    table = spark.createDataFrame(rows, "row_id long, fold int, _label double, bpm double").withColumnRenamed("_label", "popularity")
    scored = deliveries.cross_validated(table, ("bpm",), "popularity")
    errors = {r["fold"]: r for r in deliveries.popularity_errors(scored).collect()}
    assert scored.count() == 1000 and len(errors) == 6
    assert errors[None]["predicted_mse"] < 0.1 * errors[None]["baseline_mse"]
