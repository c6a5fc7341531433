import numpy as np

from waveplan.llm.language_id import PairwiseVote, documents_by_language, linear_svm, train_language_model, with_language


def test_held_out_accuracy(spark, sf001):
    """Whole texts of documents that were not learned from."""
    found = documents_by_language(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(documents, prose):
    docs = documents([(1, None), (2, ""), (3, "12 %%% 34"), (4, prose(2000, 1)), (None, "word"), (5, "½ ² ① Ⅷ")])
    model = train_language_model(docs)
    rows = {r["doc_id"]: r for r in with_language(docs, model).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 3, 4, None, 5)] == ["und", "und", "und", "en", "en", "und"]
    assert rows[4]["row"] == "x"
    assert train_language_model(documents([])) is None
    assert {r["lang_pred"] for r in with_language(docs, None).collect()} == {"und"}


def test_copies_of_a_text_are_learned_once(documents, monkeypatch):
    learned = []
    train = PairwiseVote.train.__func__
    monkeypatch.setattr(PairwiseVote, "train", classmethod(lambda cls, x, *a: learned.append(len(x)) or train(cls, x, *a)))
    texts = ["the same text again"] * 300 + [f"text of its own {chr(97 + i % 26)}{i}" for i in range(20)]
    train_language_model(documents(enumerate(texts)), sample_per_language=21)
    assert max(learned) == 21


def test_machine_separates_what_can_be_separated():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 5)).astype("f4")
    positive = x @ np.array([1, -2, 0, 0, 1]) > 0.3
    weights = linear_svm(x, positive, cost=1000)
    assert ((x @ weights[:-1] + weights[-1] > 0) == positive).mean() > 0.97
