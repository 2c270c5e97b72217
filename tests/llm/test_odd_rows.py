"""Every operator on empty tables and on odd rows; all texts are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from site_census.llm import interpolation, language, mixing, near_duplicates, packing, quality_network, quality_rules
from site_census.llm import byte_pairs, repeated_lines, vector_search, vocabulary
from site_census.llm.text import text_bytes
from pyspark.sql import functions as F

LONG = "many words of one very long text " * 40_000
ODD = [
    (1, None, None, None), (2, "", "en", ""), (3, " \n\t", "en", "a"), (4, "One line", "en", "a"), (4, "One line", "en", "a"),
    (5, "é ü 中文 😀", None, "b"), (6, LONG, "en", "b"), (7, "a\nb\nc\nd", "fr", None), (8, "a\nb\nc\nd", "fr", "a"),
]


def _network():
    texts = ["plain words in a row " * 5, "### $$$ ### $$$ " * 6] * 8
    return quality_network.fit_network(pa.array(texts), np.array([True, False] * 8), updates=60)


def _model():
    return language.fit_languages(pa.array(["the cat and the dog", "le chat et le chien"] * 5), ["en", "fr"] * 5)


OPERATORS = {
    "scores": lambda d: interpolation.score_texts(d, F.lit(interpolation.COUNTED)),
    "lines": repeated_lines.drop_repeated_lines,
    "mix": mixing.mix_sources,
    "quality": lambda d: quality_network.score_quality(d, _network()),
    "good": lambda d: quality_network.keep_good(d, _network(), 0.0),
    "classes": near_duplicates.near_duplicate_classes,
    "digests": lambda d: byte_pairs.round_trip_digests(
        d, byte_pairs.shared_vocabulary(d.sparkSession, vocabulary.rank_file())
    ),
    "rules": lambda d: quality_rules.score_divergence(d, quality_rules.language_references(d)),
    "languages": lambda d: language.identify_languages(d, _model()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_odd_row(spark, name):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    clashing = ["size", "copy", "cut", "words", "part", "block", "role", "score", "doc", "class_id", "target", "row"]
    docs = docs.select("*", *[F.lit("own").alias(c) for c in clashing])
    assert OPERATORS[name](docs).count() == len(ODD)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_packing_of_odd_rows_and_no_rows(spark):
    ranks = vocabulary.load_ranks(vocabulary.rank_file())
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string").coalesce(1)
    rows = packing.pack_documents(docs, ranks, width=64).collect()
    tokens = byte_pairs.BytePairs(ranks)
    assert sum(r["n_tokens"] for r in rows) == sum(len(tokens.encode(t or "")) for _, t, _, _ in ODD)
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_text_without_a_letter_has_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "中"), (4, "the dog")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, _model()).collect()}
    assert got[1] == got[2] == "und" and got[3] in ("en", "fr") and got[4] == "en"
    empty = language.fit_languages(pa.array([], pa.string()), [])
    assert {r["lang_pred"] for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_short_texts_score_alike_whatever_lies_beside_them():
    for short in ("", "a", "le", "the"):
        alone = language.ngram_shares(*text_bytes(pa.array([short])))
        beside = language.ngram_shares(*text_bytes(pa.array([short, "another text"])))
        assert (alone[0] == beside[0]).all() and alone.any() == (len(short) > 1)


def test_vectors_with_gaps_take_no_part(spark):
    rows = [
        (0, [1.0, 2.0]), (100, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
        (5, [1.0]), (7, [3.0, -1.0]), (7, [3.0, -1.0]), (None, [1.0, 1.0]),
    ]
    vectors = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.where("query_id = 0").collect())) == [
        (0, 1, 100, 5 << 20), (0, 2, 7, 1 << 20), (0, 3, 7, 1 << 20)
    ]
    assert vector_search.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_one_document_of_each_class_when_ids_repeat(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, nearer = " ".join(words), " ".join([*words, "more"]), " ".join([*words, "again"])
    other, pair = "a text of its own under an id that repeats", [" ".join(reversed(words)), " ".join([*reversed(words), "more"])]
    rows = [(1, text), (2, near), (2, other), (3, pair[0]), (3, pair[1]), (None, nearer), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()]
    assert len(kept) == 5 and {(1, text), (2, other), (4, None), (5, "")} < set(kept)
    assert [t in pair for d, t in kept if d == 3] == [True]
