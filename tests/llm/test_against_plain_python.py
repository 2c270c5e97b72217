"""Operators against plain versions of their rules, exact round trips and held-out accuracy."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from site_census.llm import byte_pairs, interpolation, language, mixing, near_duplicates, packing, quality_network
from site_census.llm import quality_rules, repeated_lines, vector_search, vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_the_merge_loop():
    ranks = vocabulary.load_ranks(vocabulary.rank_file())
    plain = tiktoken.Encoding("plain", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(ranks)
    draw = random.Random(4)
    signs = [*map(chr, range(32, 127)), *"éßñ中😀\n\t", "  ", "the", "ing", "aaaa", "====", "'ll"]
    made_up = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(5000)]
    for text in [*made_up, "a" * 5000, " " * 3000, "-=" * 2000, "hello wor ld " * 100_000]:
        ids = pairs.encode(text)
        assert ids == plain.encode_ordinary(text) and pairs.decode(ids) == text.encode()


def test_digests(spark, base, texts):
    ranks = vocabulary.load_ranks(vocabulary.rank_file())
    plain = tiktoken.Encoding("plain", pat_str=vocabulary.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, row in _by_id(byte_pairs.document_tokens(spark, base)).items():
        ids = " ".join(map(str, plain.encode_ordinary(texts[doc])))
        assert row["ids_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[doc].encode()).hexdigest()


def test_packed_rows_hold_every_text(spark, base, texts):
    pairs = byte_pairs.BytePairs(vocabulary.load_ranks(vocabulary.rank_file()))
    parts = collections.defaultdict(list)
    for row in packing.packed_documents(spark, base).collect():
        ids, ends = np.frombuffer(row["token_ids"], "<u2"), row["segment_ends"]
        assert len(ids) == 2048 and ends[-1] == row["n_tokens"] and row["position_resets"] == ends[:-1]
        for doc, offset, a, b in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:]):
            parts[doc].append((offset, ids[a:b].tolist()))
    for doc, text in texts.items():
        assert pairs.decode([i for _, ids in sorted(parts[doc]) for i in ids]) == text.encode()


def test_best_fit_takes_the_tightest_row():
    assert packing.best_fit_decreasing([5, 7, 3, 2, 3, 10], 10) == [[5], [1, 2], [0, 4, 3]]


def test_language_model_counts_and_gain(spark, base, texts):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {d: [*WORD.findall(t.translate(low)), None] for d, t in texts.items()}
    counts = collections.Counter(w for d, ws in tokens.items() if zlib.crc32(str(d).encode()) % 5 != 1 for w in ws)
    total, types = sum(counts.values()), len(counts)
    rows = _by_id(interpolation.document_scores(spark, base))
    for doc, words in tokens.items():
        row = rows[doc]
        score = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words)
        assert row["base_score"] == pytest.approx(score) and row["train_tokens"] == total
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    held_out = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_seen_pairs_are_likelier_than_unseen_words(spark):
    docs = [(i, t) for i, t in enumerate(["a b", "a c", "b a b", "c", "a b c", "b"])]
    probes = [(100 + i, t) for i, t in enumerate(["a", "a a", "a b", "a c", "a zz"])]
    df = spark.createDataFrame([(d, t, d % 2) for d, t in docs] + [(d, t, 2) for d, t in probes], "doc_id int, text string, role int")
    rows = _by_id(interpolation.score_texts(df, df["role"]))
    assert all(rows[d]["score"] < 0 for d, _ in docs + probes) and rows[102]["score"] > rows[104]["score"]


def test_near_duplicate_classes(spark, base, texts):
    def shingles(text):
        words = WORD.findall(text)
        return set(zip(*[words[k:] for k in range(5)])) if len(words) > 4 else {tuple(words)} - {()}

    sets = {d: shingles(t) for d, t in texts.items()}
    links = {d: [e for e in sets if e != d and len(sets[d] & sets[e]) >= 0.8 * max(1, len(sets[d] | sets[e]))] for d in sets}
    for doc, row in _by_id(near_duplicates.document_classes(spark, base)).items():
        seen, todo = {doc}, [doc]
        while todo:
            more = set(links[todo.pop()]) - seen
            seen |= more
            todo += more
        assert (row["class_id"], row["n_links"]) == (min(seen), len(links[doc]))


def test_large_groups_meet_slot_by_slot(spark, monkeypatch):
    """Copies with one word changed each; slots of ten give the same links as one slot."""
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1 :]])) for i in range(60)] + [(99, "another text of its own here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = sorted(map(tuple, near_duplicates.near_duplicate_classes(docs).collect()))
    monkeypatch.setattr(near_duplicates, "SLOT_CLASSES", 10)
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(docs).collect())) == once
    assert {c for d, c, _ in once if d != 99} == {0} and once[-1] == (99, 99, 0)


def test_repeated_passages(spark, base, texts):
    places, units = collections.defaultdict(list), {}
    for doc, text in texts.items():
        stop = r"(?<=[.!?])(?<!\b\w\.)(?<!\b\d\d\.)(?<!\b[MD][rs]\.)"
        pieces = units[doc] = [x for x in re.findall(rf".*?(?:{stop} +(?=\S)|\n|\Z)", text, re.S) if x]
        full = [i for i, piece in enumerate(pieces) if piece.strip(SPACES)]
        width = min(3, len(full))
        for k in range(len(full) - width + 1 if full else 0):
            at = full[k : k + width]
            places[tuple(pieces[i].strip(SPACES) for i in at)].append((doc, at[0], at[-1]))
    cut = collections.defaultdict(set)
    for found in places.values():
        first, *later = sorted(found)
        for doc, a, c in later:
            cut[doc] |= set(range(max(a, first[2] + 1) if doc == first[0] else a, c + 1))
    assert any(cut.values())
    for doc, row in _by_id(repeated_lines.without_repeated_lines(spark, base)).items():
        left = "".join(x for i, x in enumerate(units[doc]) if i not in cut[doc])
        if len(units[doc]) - 1 in cut[doc] and not texts[doc].endswith("\n"):
            left = re.sub(r"\s\Z", "", left)
        assert row["text"] == left


def test_repeated_passages_inside_lines_and_short_copies(spark):
    """Texts made up for the test."""
    passage = "Der Fluss war über Nacht gestiegen. Nobody had seen Mr. J. R. Hall leave! Was the bridge still open?"
    rows = [
        (1, f"It began in May. {passage} They waited."), (2, f"Élan first.\nAn own start. {passage} An own end.\nLast line"),
        (3, "Only one line"), (4, "Only one line"), (5, "Two parts. Of one text"), (6, "Two parts. Of one text"), (7, "Two parts."),
        (8, f"Own words. {passage}"), (9, "Dr. J. R. R. Hall came."), (10, "Dr. J. R. R. Hill went."),
        (11, "a\nb\nc\nd"), (12, "x\na\n\nb\nc\n\ny"), (13, "一。二。三。四。"), (14, "零。一。二。三。五。"), (15, "Ha. Ho ho.\nHa. Ho ho.\nHa. Ho ho."),
    ]
    got = _by_id(repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc.doc_id", "text", "removed_lines"))
    changed = {
        2: ("Élan first.\nAn own start. An own end.\nLast line", 3), 4: ("", 1), 6: ("", 2), 8: ("Own words.", 3),
        12: ("x\n\ny", 3), 14: ("零。五。", 3), 15: ("Ha. Ho ho.\nHa.", 3),
    }
    assert {d: (r["text"], r["removed_lines"]) for d, r in got.items()} == {d: changed.get(d, (t, 0)) for d, t in rows}


def test_mix_comes_near_its_targets(spark, data_dir):
    rows = mixing.source_mix(spark, f"{data_dir}/sf0.1").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.source_mix(spark, f"{data_dir}/sf0.1").collect()))
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_large_documents_keep_their_chance_and_others_make_up(spark):
    rows = [(i, s, n) for s, n_docs in (("a", 900), ("b", 300), (None, 600)) for i, n in enumerate([50] * n_docs + [9_000, 9_000, 4_000])]
    docs = spark.createDataFrame([*rows, *rows[:3]], "doc_id long, source string, n long")
    totals, drawn = collections.Counter(), collections.Counter()
    for seed in range(6):
        taken, target = collections.Counter(), {}
        for r in mixing.mix_sources(docs, seed=seed, size=F.col("n")).collect():
            assert 0 <= r["copies"] <= 3
            taken[r["source"]] += r["copies"] * r["size"]
            target[r["source"]] = r["target"]
            if r["size"] > 50:
                totals[r["source"]] += r["target"] / r["source_size"]
                drawn[r["source"]] += r["copies"]
        assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert all(abs(drawn[s] - totals[s]) <= 6 for s in totals)


def test_targets_stop_at_three_times_a_source(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), (None, 40)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert got == pytest.approx({"b": 30.0, "a": 30.0, None: 90.0})


def test_text_measures(spark, base, texts):
    for doc, row in _by_id(quality_rules.quality_verdicts(spark, base)).items():
        text = texts[doc]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if x.strip(SPACES)]
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert row[1:6] == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)
        )
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in language.document_languages(spark, base).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in found) > 0.99 * len(found)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rules = _by_id(quality_rules.quality_verdicts(spark, base))
    good = [d for d, q in labels.items() if q == 1 and not rules[d]["base_failed"]]
    assert sum(rules[d]["kept"] for d in good) > 0.99 * len(good)
    scored = [r for r in quality_network.document_quality(spark, base).collect() if r["held_out"] and r["doc_id"] in labels]
    for label, least in ((1, 0.99), (0, 0.9)):
        of = [r for r in scored if labels[r["doc_id"]] == label]
        assert sum(r["predicted"] == label for r in of) > least * len(of)


def test_vector_search_is_exact(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").collect()
    ids = np.array([r["vec_id"] for r in rows])
    whole = np.floor(np.array([r["embedding"] for r in rows], float) * 1024).astype(int)
    want = []
    for i in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:10]
        want += [(ids[i], k + 1, ids[j], scores[j]) for k, j in enumerate(best)]
    assert sorted(map(tuple, vector_search.nearest_embeddings(spark, f"{data_dir}/sf0.01").collect())) == sorted(want)
