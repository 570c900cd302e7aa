from collections import Counter

import corpus_pipeline
from rows import documents, text

# Made-up documents: clean ones, copies of some of them, and ones with an invented insult.
CLEAN = {i: text(i, 80) for i in range(200)}
COPIES = {1000 + i: CLEAN[i] for i in range(20)}
TOXIC = {2000 + i: text(500 + i, 80) + " you grobnik" for i in range(60)}
ODD = {3000: None, 3001: "", 3002: "one"}


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(i, t, "ab"[i % 2]) for i, t in (CLEAN | COPIES | TOXIC | ODD).items()]
    docs, folder = documents(spark, rows), str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    (spark.createDataFrame([(i, int(i in TOXIC)) for i, _, _ in rows], "doc_id bigint, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "line"]
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    toxicity, lines, near, mixed = kept.values()
    assert set(toxicity) == {*CLEAN, *COPIES, *ODD}
    assert set(lines) == set(near) == {*CLEAN, *ODD}
    assert set(mixed) <= set(near) and len(mixed) > len(near)
    ids = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(ids) == len(mixed)
    assert all(r.n_tokens == len(r.ids) and r.intact for r in ids)


def test_rows_without_an_id_and_with_a_repeated_one_are_mixed_and_encoded(spark, tmp_path):
    rows = [(None, text(i, 40), "a") for i in range(30)] + [(5, text(100 + i, 40), "b") for i in range(30)] + [(6, None, None)]
    docs = documents(spark, rows).withColumnRenamed("line", "copies")  # clashes with a column of the mix
    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    taken = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert set(taken) <= {(i, t) for i, t, _ in rows} and max(taken.values()) == 2
    assert {i for i, _ in taken} >= {None, 5} and len(taken) > 30
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert len(encoded) == len(rows) and all(r.intact for r in encoded)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sum(r.doc_id is None for r in kept) == 30


def test_all_stages_on_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
