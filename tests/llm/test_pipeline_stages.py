"""What each stage of the corpus pipeline keeps and changes; all texts are made up for the tests."""

import collections
import tempfile

import corpus_pipeline
from site_census.llm import byte_pairs, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def _documents(spark, texts, source=lambda i: "a"):
    rows = [(i, t, "en", source(i), None if t is None else len(t), "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_good_documents_stay(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = {i: f"plain words number {i} stand in a row of text " * 4 for i in range(0, 120, 2)}
    bad = {i: f"### $$$ {i} %%% ### $$$ " * 6 for i in range(1, 120, 2)}
    docs = _documents(spark, good | bad | {500: None, 501: ""})
    docs.write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i in good)) for i in good | bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, base)
    assert kept.schema == docs.schema
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids - {500, 501} == set(good) and (500 in ids) == (501 in ids)


def test_later_copies_of_a_passage_go(spark):
    passage = " ".join(f"Sentence {n} of the passage has some words of its own." for n in "one two three four five six".split())
    texts = {
        1: f"The first document begins here.\n{passage}\nThe first document ends.", 2: f"Another start.\n{passage}\nAnother end.",
        3: passage, 4: "Nothing here is shared. Not a line.\nNot a word.", 5: None, 6: "",
    }
    docs = _documents(spark, texts)
    cleaned = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert cleaned.columns == docs.columns
    left = {r["doc_id"]: r for r in cleaned.collect()}
    assert sorted(left) == [1, 2, 4, 5, 6]
    assert left[1]["text"] == texts[1] and left[4]["text"] == texts[4]
    assert "Another start." in left[2]["text"] and "Another end." in left[2]["text"] and "passage" not in left[2]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in left.values() if r["text"])


def test_sources_are_taken_by_weight(spark):
    docs = _documents(spark, {i: f"four words in {i}" for i in range(600)}, source=lambda i: "ab"[i % 2])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    taken = collections.Counter(r["source"] for r in rows)
    assert abs(taken["a"] - 200) <= 2 and abs(taken["b"] - 400) <= 2
    assert max(collections.Counter(r["doc_id"] for r in rows).values()) <= 2


def test_encoded_documents_decode_to_their_texts(spark):
    texts = {1: "Plain words.", 2: "é 中文 😀\n\n", 3: None, 4: "", 5: "a" * 5000}
    pairs = byte_pairs.BytePairs(vocabulary.load_ranks(vocabulary.rank_file()))
    rows = corpus_pipeline.encode(spark, _documents(spark, texts), "").collect()
    assert {r["doc_id"]: pairs.decode(r["token_ids"]).decode() for r in rows} == {i: t or "" for i, t in texts.items()}
