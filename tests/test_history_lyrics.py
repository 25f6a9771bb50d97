"""Artists' earlier releases and signature words, against plain loops over the same rows."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from pathlib import Path

import pytest

from vaglio.plans import history, lyrics
from vaglio.plans.catalogue import cast_tracks_of


def expected_history(row, rows):
    if row.id_artist is None or row.album_release_date is None:
        return (None,) * 4
    ages = [((row.album_release_date - r.album_release_date).days, r.popularity) for r in rows if r.album_release_date]
    earlier = [(age, p) for age, p in ages if age > 0]
    known = [p for _, p in earlier if p is not None and 0 <= p <= 100]
    mean = pytest.approx(sum(known) / len(known)) if known else None
    return len(earlier), sum(age <= 365 for age, _ in earlier), mean, min((age for age, _ in earlier), default=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_counts_only_earlier_days(spark, data_root, folder):
    rows = cast_tracks_of(spark, f"{data_root}/{folder}").select("row_id", "id_artist", "album_release_date", "popularity").collect()
    by_artist = defaultdict(list)
    for r in rows:
        by_artist[r.id_artist].append(r)
    found = history.artist_history(spark, f"{data_root}/{folder}").collect()
    key = lambda values: tuple(-1.0 if v is None else v for v in values)
    want = sorted(((r.row_id, expected_history(r, by_artist[r.id_artist])) for r in rows), key=lambda x: (x[0] or 0, str(x[1][:2])))
    have = sorted(((r.row_id, tuple(r[1:])) for r in found), key=lambda x: (x[0] or 0, str(x[1][:2])))
    assert [(i, key(v)) for i, v in have] == [(i, key(v)) for i, v in want]
    assert any(v[0] for _, v in have)


def words_of(text):
    letters = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text)
    return {w.lower() for w in letters.split()}


def expected_words(rows):
    newest = {}
    for r in rows:
        if r.id not in newest or newest[r.id].row_id < r.row_id:
            newest[r.id] = r
    counts = defaultdict(lambda: defaultdict(int))
    for r in newest.values():
        for w in words_of(r.lyrics or "") if r.id_artist is not None else ():
            counts[r.id_artist][w] += 1
    users = defaultdict(int)
    for own in counts.values():
        for w in own:
            users[w] += 1
    out = set()
    for artist, own in counts.items():
        scored = sorted((-round(n * math.log(len(counts) / users[w]), 6), w.encode(), n) for w, n in own.items())
        out |= {(artist, k + 1, w.decode(), n, -s) for k, (s, w, n) in enumerate(scored[:10]) if s < 0}
    return out


def test_signature_words_equal_a_plain_count(spark, tiny_dir):
    rows = cast_tracks_of(spark, tiny_dir).select("row_id", "id", "id_artist", "lyrics").collect()
    assert {tuple(r) for r in lyrics.signature_words(spark, tiny_dir).collect()} == expected_words(rows)


def test_words_are_runs_of_letters_and_marks(spark):
    # made-up lyrics: accents, an apostrophe, digits, a combining mark, a record that was replaced
    rows = [(1, "a", "X", "L'AMORE è 2volte\namore"), (2, "b", "X", "amore café"), (3, "c", "Y", "l volte"), (4, "d", None, "amore"), (5, "e", "Y", None), (0, "a", "Y", "perso")]
    frame = spark.createDataFrame(rows, "row_id long, id string, id_artist string, lyrics string")
    found = [tuple(r)[:4] for r in lyrics.marking_words(lyrics.newest_records(frame)).orderBy("id_artist", "position").collect()]
    assert found == [("X", 1, "amore", 2), ("X", 2, "café", 1), ("X", 3, "è", 1)]
    assert lyrics.marking_words(frame.limit(0)).collect() == []


def test_words_take_less_room_than_the_lyrics_on_their_way_to_the_artists(spark):
    # made-up lyrics: 100 artists who each use 600 of 1,000 words of three letters
    spell = lambda n: "".join(chr(97 + n // 26**k % 26) for k in range(3))
    texts = [" ".join(spell((7 * artist + k) % 1000) for k in range(600)) for artist in range(100)]
    frame = spark.createDataFrame([(f"artist {i}", text) for i, text in enumerate(texts)], "id_artist string, lyrics string")
    kept = lambda: sum(p.stat().st_size for p in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if p.is_file())
    before = kept()
    assert lyrics.marking_words(frame).count() == 1000
    assert kept() - before < sum(map(len, texts))


def test_words_of_a_track_travel_together(spark):
    frame = spark.createDataFrame([("X", "amore volte"), ("X", "amore"), ("Y", "42")], "id_artist string, lyrics string")
    used = lyrics.words_by_artist(frame)
    plan = used._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("explode(split(") < plan.index("Exchange hashpartitioning")
    assert {tuple(r) for r in used.collect()} == {("X", "amore", 2), ("X", "volte", 1)}
