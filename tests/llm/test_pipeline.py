"""The stages of the corpus pipeline on odd documents. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

CLASHES = ["score", "predicted", "lang_pred", "fits", "row", "_row", "id", "copy", "copies", "document", "taken"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two languages with columns that stages use as names, and labels that call short words bad."""
    pick = random.Random(4)
    known = {"en": "the house and with water that this from".split(), "de": "das haus und mit wasser nicht auch über".split()}
    text = lambda lang, n: " ".join(pick.choice(known[lang]) + pick.choice(["", "", "s", "er", "en"]) for _ in range(n))
    rows = [(k, text(lang := ("en", "de")[k % 2], 60 if k % 3 else 4), lang, "ab"[k % 5 == 0]) for k in range(240)]
    rows += [(500, rows[1][1], "de", "a"), (500, rows[1][1], "de", "a"), (None, rows[2][1], None, None), (501, None, None, "a"), (502, "", "en", None), (503, "12 34", None, "b")]
    base = str(tmp_path_factory.mktemp("pipeline"))
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHES)
    spark.createDataFrame([(*r, *CLASHES) for r in rows], schema).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs_after = pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs_after.columns == docs.columns
        rows = docs_after.collect()
        assert rows and all([r[c] for c in CLASHES] == CLASHES for r in rows), name
        assert {r.text for r in rows} <= {r.text for r in docs.collect()}
        left[name], docs = rows, docs_after
    assert all(r.doc_id is None or r.doc_id >= 500 or r.doc_id % 3 for r in left["quality"])
    assert len(left["quality"]) >= 160 and len({r.text for r in left["near copies"]}) == len(left["near copies"])
    assert not {501, 502, 503} & {r.doc_id for r in left["language"]}
    done = pipeline.run(spark, folder).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in done) == sorted((r.doc_id is None, r.doc_id, r.text) for r in left["source mix"])
