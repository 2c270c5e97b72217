"""Resampling, phrase mining and posting lists against plain versions; all texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from site_census.llm import importance, phrases, posting_lists

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string"
CLASHING = ["weight", "copy", "n", "phrase", "bucket", "rank", "score", "n_words", "list", "vector"]


def _clash(df):
    return df.select("*", *[F.lit("own").alias(c) for c in CLASHING])


def _texts(n, seed):
    draw = random.Random(seed)
    words = ["alpha", "beta", "Gamma", "déjà", "Été", "x1", "new", "york", "city", "of", "the", "z" * 40]
    made = []
    for i in range(n):
        parts = draw.choices(words, weights=range(len(words), 0, -1), k=draw.randrange(60))
        made.append("".join(w + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ", ", "-"]) for w in parts))
    return made


ODD = [(None, "a b c " * 20, None), (None, "a b c " * 20, None), (900, None, "en"), (901, "", None), (902, " .,\n", "en"), (903, "new york city " * 30_000, "en")]


def _plain_scores(rows, target, percent, least, seed, buckets):
    def features(text):
        return [zlib.crc32(w.encode()) % buckets for w in WORD.findall((text or "").translate(LOWER))]

    found = [(d, features(t)) for d, t, _ in rows]
    s, t = collections.Counter(), collections.Counter()
    for _, f in found:
        s.update(f)
    for text in target:
        t.update(features(text))
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    out = []
    for d, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        out.append([d, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = i + 1
    return collections.Counter(map(tuple, out))


def test_resampling_equals_plain_sums(spark):
    rows = [(i, t, "en") for i, t in enumerate(_texts(300, 1))] + ODD
    target = ["New York city", None, "", "the city of déjà été " * 9]
    docs = _clash(spark.createDataFrame(rows, SCHEMA).repartition(5))
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resampling_scores(docs, goal, percent=30, min_words=20, seed=7, buckets=1000)
    got = collections.Counter(map(tuple, found.select("doc_id", "n_features", "weight", "score", "rank").collect()))
    assert got == _plain_scores(rows, target, 30, 20, 7, 1000)
    drawn = importance.drawn_documents(docs, goal, percent=30, min_words=20, seed=7, buckets=1000)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in got if r[4]}


def test_resampling_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "one two three", "en")], SCHEMA)
    assert importance.resampling_scores(none, some).count() == 0
    assert [r["n_features"] for r in importance.resampling_scores(some, none).collect()] == [3]


def test_hashes_of_words_of_every_length():
    data = np.frombuffer(bytes(random.Random(3).randbytes(5000)), np.uint8)
    cuts = np.cumsum([0, *range(90)])
    found = importance.crc32_spans(data, cuts[:-1], cuts[1:])
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _plain_phrases(rows, least, keep):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, of in counts.items():
        held = {p: n for p, n in of.items() if n >= least}
        found = []
        for p, a in held.items():
            inside = any(n >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, n in held.items())
            if len(p) > 1 and not inside:
                score, k = min((1000 * a * total[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:keep])]
    return sorted(out)


@pytest.mark.parametrize("share", [0, 0.02, 0.3, 1])
def test_phrases_are_exact_whatever_the_sample(spark, share):
    rows = [(i, t, random.Random(i).choice(["en", "fr", None])) for i, t in enumerate(_texts(400, 2))] + ODD
    docs = _clash(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = phrases.score_phrases(phrases.frequent_phrases(docs, min_count=8, sample_share=share), keep=50)
    assert sorted(map(tuple, found.collect())) == _plain_phrases(rows, 8, 50)


def test_phrases_are_counted_by_short_hashes(spark):
    docs = spark.createDataFrame([(t, "en") for t in _texts(50, 3)], "text string, lang string").repartition(3)
    counts = phrases.count_around(docs, phrases.empty_bitmap(), None, range(1, 2)).toPandas()
    words = collections.Counter(w for t in _texts(50, 3) for w in re.findall(r"[^ \t.,;:!?\x0A-\x0D]+", (t or "").translate(LOWER)))
    assert sorted(counts["n"]) == sorted(words.values())
    assert counts["item"].between(0, 2**40 - 1).all()


def test_scores_of_very_large_counts(spark):
    big = 10**13
    rows = [("en", "", 0, 9 * big), ("en", "a", 1, 3 * big), ("en", "b", 1, 2 * big), ("en", "a b", 2, big + 1)]
    best = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long")).first()
    assert best["score"] == 1000 * (big + 1) * 9 * big // (6 * big * big)


def test_phrases_are_sent_once_a_core_whatever_the_files(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 20 * cores, 1, 10 * cores).selectExpr("'one two three' AS text", "'nl' AS lang")
    every = ~phrases.empty_bitmap()
    sent = phrases.task_counts(docs, every, 2).toPandas()
    assert len(sent) <= 6 * cores  # three words, two pairs and the total
    assert sent.groupby("phrase")["n"].sum().to_dict() == {"": 60 * cores} | dict.fromkeys(
        ["one", "two", "three", "one two", "two three"], 20 * cores
    )


def test_no_phrases_in_no_documents(spark):
    assert phrases.score_phrases(phrases.frequent_phrases(spark.createDataFrame([], SCHEMA))).count() == 0


def _vectors(n, size, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(20, size))
    return (centres[draw.integers(0, 20, n)] + 0.5 * draw.normal(size=(n, size))) * draw.uniform(0.5, 2, (n, 1))


def test_most_of_the_nearest_vectors_are_found(spark):
    made = _vectors(4000, 16, 4)
    made[7] *= 4
    made[1000:2500] = made[7]  # a third and more are the same vector, the longest one
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    table = _clash(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6))
    vectors = posting_lists.usable_vectors(table)
    found = posting_lists.nearest_in_lists(vectors, vectors.where("vec_id % 10 = 0"), k=10, list_rows=50)
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    assert sorted(got) == list(range(0, 4000, 10))
    for query, answers in got.items():
        scores = made @ made[query]
        assert [a[0] for a in answers] == list(range(1, 11)) and query not in {a[1] for a in answers}
        assert [a[2] for a in answers] == pytest.approx(scores[[a[1] for a in answers]], rel=1e-12)
        keys = [(-a[2], a[1]) for a in answers]
        assert keys == sorted(keys)
        scores[query] = -np.inf
        hits += sum(a[2] >= np.partition(scores, -10)[-10] - 1e-9 for a in answers)
    assert hits >= 0.9 * 10 * len(got)
    assert [a[1] for a in got[1000]] == [7, *range(1001, 1010)]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 2.0]), (20, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [0.0, 0.0]), (6, []),
        (8, [5.0]), (40, [2.0]), (7, [3.0, -1.0]), (None, [1.0, 1.0]), (60, [1.0, 1.0, 1.0]),
    ]
    vectors = posting_lists.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = posting_lists.nearest_in_lists(vectors, vectors.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 20, 5.0), (0, 2, 7, 1.0), (20, 1, 0, 5.0), (20, 2, 7, 1.0), (40, 1, 8, 10.0)]
    assert posting_lists.nearest_in_lists(vectors.limit(0), vectors.limit(0)).count() == 0


def test_counts_are_added_up_while_few_are_held():
    def table(words):
        return pa.table({"lang": ["nl"] * len(words), "phrase": words, "n_words": [1] * len(words), "n": [1] * len(words)})

    repeated = list(phrases.added_in_parts((table(["a", "b"]) for _ in range(50)), most=10))
    assert [sorted(zip(*t.select(["phrase", "n"]).to_pydict().values())) for t in repeated] == [[("a", 50), ("b", 50)]]
    different = list(phrases.added_in_parts((table([f"w{i}", f"v{i}"]) for i in range(50)), most=10))
    assert max(t.num_rows for t in different) <= 12 and sum(t.num_rows for t in different) == 100
