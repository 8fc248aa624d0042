"""The corpus pipeline on made-up documents."""

import random

import numpy as np
import pandas as pd

import corpus_pipeline
from iolens.llm.tokens import token_ids, vocabulary_path


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    item, copied = prose(20), prose(60)
    texts = {i: f"Menu\n{prose(50)}" for i in range(200)}
    texts |= {i: f"{texts[i]} dummkopf{prose(1)} dummkopf" for i in range(0, 200, 10)}  # made-up insult
    texts |= {201: copied, 202: copied + " more", 203: f"{prose(20)} {item} {prose(20)}", 204: None, 205: ""}
    rows = [(i, text, "en", "site", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(texts) - set(range(0, 200, 10)) - {202, 203}
    ids = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in packed.select("doc_id", "ids").collect()}
    assert ids[201] == [*token_ids(copied, vocabulary_path()), 0]


def test_long_texts_reach_python_a_few_at_a_time(spark, tmp_path, monkeypatch):
    # Twelve made-up texts of more than a megabyte; the stand-in rejects whatever comes in a large batch.
    def reject_large_batches(docs, model):
        def score(batches):
            for batch in batches:
                yield pd.DataFrame({"doc_id": batch["doc_id"], "predicted": int(batch["text"].str.len().sum() > 8_000_000)})

        return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, predicted int")

    monkeypatch.setattr(corpus_pipeline, "train_toxicity_model", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", reject_large_batches)
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.range(0, 12, 1, 1).selectExpr("id as doc_id", "repeat('wort ', 250000) as text")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 12
