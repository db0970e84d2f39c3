"""The document pipeline over small tables that hold one case of everything it drops."""

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, lang string, score string"


def write_tables(spark, folder, documents, labels, items):
    for name, rows, schema in (
        ("documents", documents, COLUMNS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_drops_what_its_stages_find(spark, tmp_path):
    clean = {k: prose(k, 120) for k in range(150)}
    # Made up: an invented insult, and text of symbols in place of words.
    toxic = {k: f"{prose(k, 60)} zwurpel {prose(k + 1, 60)}" for k in range(1000, 1080)}
    poor = {k: " ".join(f"$$${k * j % 997}###" for j in range(1, 120)) for k in range(2000, 2080)}
    item = prose(77_777, 30)
    words = clean[3].split()
    copy, leaked = " ".join([*words[:60], "andere", *words[61:]]), f"{prose(88_888, 50)} {item} {prose(99_999, 50)}"
    texts = clean | toxic | poor | {3000: copy, 3001: leaked, 3002: None, 3003: ""}
    labels = [(k, int(k < 2000), int(1000 <= k < 2000)) for k in texts if k < 3000]
    write_tables(spark, tmp_path, [(k, t, None, "x") for k, t in texts.items()], labels, [(1, item)])
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r["doc_id"] for r in result]
    assert len(kept) == len(set(kept)) and not {k for k in kept if 1000 <= k < 3000} and 3001 not in kept
    assert len({3, 3000} & set(kept)) == 1
    assert len(set(kept) & (clean.keys() - {3})) == len(clean) - 1
    assert all(len(r["ids"]) > 0 for r in result if texts[r["doc_id"]])


def test_pipeline_takes_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_keep_columns_and_odd_rows_without_labels(spark, tmp_path):
    rows = [(1, "a b c", None, "x"), (1, "a b c", None, "x"), (2, None, None, None), (None, "", "de", "")]
    write_tables(spark, tmp_path, rows, [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor, corpus_pipeline.drop_benchmark_texts):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and found.count() == len(rows)
