"""Samples to train on take texts of every length; all texts are made up for the tests."""

import numpy as np
import pyarrow as pa

from site_census.llm import quality_network
from site_census.llm.tables import bounded_sample
from site_census.llm.text import text_bytes

SCHEMA = "doc_id long, text string"


def test_long_texts_are_drawn_unless_the_sample_grows_too_large(spark):
    rows = [(i, "x" * i) for i in range(1, 40)] + [(1000, "é" * 50_000), (None, None), (3, "xxx"), (3, "another")]
    texts = spark.createDataFrame(rows, SCHEMA)
    everything = {tuple(r) for r in bounded_sample(texts, 100, 1 << 20, seed=1).collect()}
    assert everything == set(rows)
    small = {tuple(r) for r in bounded_sample(texts, 100, 99_999, seed=1).collect()}
    assert small == set(rows) - {(1000, "é" * 50_000)}
    assert bounded_sample(texts, 5, 1 << 20, seed=1).count() == 5
    assert bounded_sample(texts.limit(0), 5, 1 << 20, seed=1).count() == 0


def test_labelled_texts_of_any_length_train_the_network(spark):
    docs = spark.createDataFrame([(1, "a" * 50_000), (1, "b"), (2, "c"), (3, None), (None, "d")], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    found = quality_network.training_texts(docs, labels, rows=10, most_bytes=1 << 20)
    assert {(r["doc_id"], r["text"], r["quality"]) for r in found.collect()} == {(1, "a" * 50_000, 1), (1, "b", 1), (3, None, 0)}


def test_the_strongest_chunk_is_found_in_batches_of_any_size():
    texts = ["plain words in a row " * 5, "### $$$ ### $$$ " * 6, ""] * 50
    network = quality_network.fit_network(pa.array(texts[:2] * 8), np.array([True, False] * 8), updates=60)
    data, first = quality_network.cells(*text_bytes(pa.array(texts)))
    best, where = quality_network.strongest(network, data, first, locate=True)
    few, _ = quality_network.strongest(network, *quality_network.cells(*text_bytes(pa.array(texts[:3]))))
    np.testing.assert_allclose(best, np.tile(few, (50, 1)), rtol=1e-5)
    full = np.array([t != "" for t in texts])
    assert (where[~full] == -1).all()
    assert ((where >= first[:-1, None]) & (where < first[1:, None]))[full].all()
