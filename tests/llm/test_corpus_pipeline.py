import corpus_pipeline
from waveplan.llm.token_ids import text_encoder, tokenizer_path


def test_each_stage_does_its_work(spark, documents, prose, tmp_path):
    question = " ".join(f"question{i}" if i % 3 else "what" for i in range(40))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    lines = "\n".join(prose(12, s).replace("\n", " ") for s in range(100, 140))
    near = prose(3000, 1).replace("\n", " ")
    pairs = [(1, near), (2, near + " end"), (3, None), (4, "12 34"), (5, lines), (6, prose(50, 3) + "\n" + lines),
             (7, lines), (8, prose(200, 4) + question), (9, prose(90, 5))]
    docs, kept = documents(pairs), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs = docs.cache()
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept == [{1, 2, 5, 6, 7, 8, 9}, {1, 2, 5, 6, 8, 9}, {1, 5, 6, 8, 9}, {1, 5, 6, 9}]
    assert len(docs.where("doc_id = 6").first()["text"]) < len(lines)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    encoder = text_encoder(tokenizer_path())
    assert sum(r["length"] for r in packed) == sum(len(encoder.encode(r["text"])) // 4 + 1 for r in docs.collect())


def test_rows_without_id_are_judged_one_by_one(spark, documents, prose, tmp_path):
    question = " ".join(f"question{i}" if i % 3 else "what" for i in range(40))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    near, clean = prose(3000, 1).replace("\n", " "), prose(200, 2).replace("\n", " ")
    docs = documents([(1, near), (None, near + " end"), (None, clean), (None, prose(200, 4).replace("\n", " ") + question)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
    assert {r["text"] for r in docs.collect()} == {near, clean}


def test_documents_without_labels_stay(spark, documents, prose, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    unlabelled, empty = documents([(i, prose(80, i)) for i in range(9)] + [(9, "12 34")], lang=None), documents([])
    kept = []
    for docs in (unlabelled, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).cache()
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [list(range(9)), []]


def test_whole_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
