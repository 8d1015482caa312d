"""Benchmark leaks against exhaustive scoring, quality against held-out labels, and the pipeline."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import decontaminate as D
from marketlens.llm import quality, queries


def _sentences(count, seed):
    pick = random.Random(seed)
    words = ["the", "of", "and", *("".join(pick.choice("aeioubcdfgklmnprst") for _ in range(6)) for _ in range(400))]
    return [" ".join(pick.choice(words[: pick.choice([3, 400])]) for _ in range(pick.randint(10, 40))) for _ in range(count)]


def test_search_finds_all_items_above_the_threshold():
    items = _sentences(300, 1)
    index = D.ItemIndex([(i, text, "") for i, text in enumerate(items)])
    pick = random.Random(2)
    for text in [*items[:40], *_sentences(40, 1), *(" ".join(pick.sample(t.split(), len(t.split()) * 3 // 4)) for t in items[:40])]:
        terms = sorted({index.vocabulary[w] for w in D.words(text) if w in index.vocabulary})
        scores = np.zeros(len(index.items))
        for term in terms:
            scores[index.postings[term].items] += np.array(index.postings[term].impacts)
        assert {i for i, _ in index.search(terms)} == set(np.flatnonzero(scores >= D.RETRIEVE - 1e-9).tolist())


def test_leaks(spark):
    items, others = _sentences(30, 4), _sentences(30, 5)
    texts = [f"{others[0]} {items[3].upper()}! {others[1]}", others[2], None, "", " ".join(others[3:30]) + " " + items[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [(i, text, "") for i, text in enumerate(items)] + [(98, "short item", "yes"), (99, None, None)]
    test_items = spark.createDataFrame(rows, "item_id long, question string, answer string").fillna("")
    assert {(r["doc_id"], r["item_id"]) for r in D.find_leaks(docs, test_items).collect()} == {(0, 3), (4, 7)}
    assert {r["doc_id"] for r in D.drop_leaks(docs, test_items).collect()} == {1, 2, 3}
    assert D.find_leaks(docs, test_items.limit(0)).count() == 0 == D.find_leaks(docs.limit(0), test_items).count()


def test_blocks_of_items_score_as_one_index(spark, monkeypatch):
    items = _sentences(60, 6)
    pick = random.Random(7)
    # Copies with some words replaced, close to the threshold.
    texts = [" ".join(word if pick.random() > share else "other" for word in item.split()) for item in items for share in (0.05, 0.1, 0.15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame([(i, text, "") for i, text in enumerate(items)], "item_id long, question string, answer string")
    found = []
    for size in (D.ITEMS_PER_BLOCK, 20):
        monkeypatch.setattr(D, "ITEMS_PER_BLOCK", size)
        found.append({(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in D.find_leaks(docs, rows).collect()})
    assert found[0] == found[1] and len(found[0]) > 30


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").select("kept", (F.col("quality") == 1).alias("good")).collect()
    good = [kept for kept, is_good in rows if is_good]
    assert sum(good) >= 0.99 * len(good)
    assert sum(kept == is_good for kept, is_good in rows) >= 0.97 * len(rows)


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a fine text of some words.")], "doc_id long, text string")
    assert docs.select(quality.quality_scores(docs).alias("s")).where("s between 0 and 1").count() == 4
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    import corpus_pipeline

    plain = [f"{text}. it is in the house and that was for you.".capitalize() for text in _sentences(40, 8)]
    junk = [f"{'$$$ %%% ### &&& !!! ' * 30} {i}" for i in range(12)]
    leak = _sentences(1, 9)[0] + " end of it."
    texts = [*plain, plain[0], plain[1], plain[2] + " " + leak, *junk]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {*range(2, 40), 40, 41}


def test_short_items_are_found_in_one_piece():
    index = D.ItemIndex([(1, "What is the capital of Peru?", "Lima"), (2, "日本の首都はどこですか。", "東京"), (3, "", "")])
    hits = lambda text: {index.items[i][0] for i in index.leaks(text)}
    assert hits("Quiz: what is the capital of Peru? Lima. Next one") == {1}
    assert hits("Lima is what the capital of Peru is") == set()
    assert hits("問題。日本の首都はどこですか。東京。次") == {2}
