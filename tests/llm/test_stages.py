"""The pipeline's filtering stages keep whole rows, whatever their columns are called."""

import pytest

from corpus_pipeline import STAGES

EXTRA = ["row", "_row", "doc", "id", "bucket", "rate", "seed", "target", "size", "hash", "group", "kept", "times", "n", "site", "bins", "label"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def made_up_documents(spark):
    """Different texts, one exact copy, one near copy, and rows with nulls; every extra column names its row."""
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(20)]
    rows = [(i, t, "a", "en") for i, t in enumerate(texts)]
    rows += [(100, texts[0], "b", None), (101, texts[1] + " more", None, "en"), (102, None, None, None), (None, "", "b", "en"), (None, "", "b", "en")]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    return spark.createDataFrame([(*r, *[f"{r[0]} {c}" for c in EXTRA]) for r in rows], schema)


@pytest.mark.parametrize("name,stage,n_rows", [(*STAGES[0], 25), (*STAGES[1], 22), (*STAGES[2], 23), (*STAGES[3], None)], ids=[s[0] for s in STAGES[:4]])
def test_rows_stay_whole(spark, folder, name, stage, n_rows):
    docs = made_up_documents(spark)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert n_rows is None or len(rows) == n_rows
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}


@pytest.mark.parametrize("name,stage", STAGES, ids=[s[0] for s in STAGES])
def test_empty_tables(spark, folder, name, stage):
    docs = made_up_documents(spark).limit(0)
    got = stage(spark, docs, folder)
    assert got.count() == 0
    assert got.columns[: len(docs.columns)] == docs.columns
