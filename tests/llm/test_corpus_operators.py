"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelrank.llm import attribution, chat, fingerprints, mixing, near_duplicates, nearest, quality, secret_scan, toxicity, words

DOC = "doc_id long, text string, lang string, source string, score string, row string"  # with names that the operators use inside


def some_words(seed, many, of=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(of)}" for _ in range(many)]


def frame(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, "en", source(i), "x", "y") for i, t in enumerate(texts)], DOC)


def runs(text, size=5):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + size]) for i in range(max(1, len(parts) - size + 1))} if parts else set()


def test_word_hashes_follow_words_not_places():
    texts = pa.array(["a b  c", "", "A b\nc", " ", "x" * 600_000 + " c", "é É"])
    hashes, at = words.hash_words(texts)
    assert np.diff(at).tolist() == [3, 0, 3, 0, 2, 2]
    assert hashes[:3].tolist() == hashes[3:6].tolist() and hashes[7] == hashes[2] and hashes[8] == hashes[9]
    _, counts, at = words.shingle_sets(pa.array(["a b a b a", "a"]), 2)
    assert sorted(counts[:at[1]]) == [2, 2] and counts[at[1]:].tolist() == [1]


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = some_words(1, 300, 5000)
    near = base.copy()
    near[100] = "edited"
    far = base[:150] + some_words(2, 150, 5000)
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base), None, "", "one two", "one two", " ".join(some_words(3, 30_000, 90_000))]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].class_id for i in range(9)] == [0, 0, 2, 0, 4, 4, 6, 6, 8]
    assert got[1].links == 1 and got[2].links == 0
    assert sorted(r.doc_id for r in near_duplicates.keep_one(frame(spark, texts)).collect()) == [0, 2, 4, 6, 8]
    assert near_duplicates.near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_near_copies_hold_together_in_a_group_of_a_third_of_all_rows(spark):
    base = some_words(1, 300, 10**6)
    copies = [" ".join(f"edit{i}-{k}" if k in (40 + i, 130 + i, 220 + i) else w for k, w in enumerate(base)) for i in range(0, 60, 6)]
    assert 0.8 < len(runs(copies[0]) & runs(copies[1])) / len(runs(copies[0]) | runs(copies[1])) < 0.87
    texts = copies + [" ".join(some_words(k, 100, 10**6)) for k in range(2, 22)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: 0 if i < 10 else i for i in range(30)}


def test_all_documents_of_a_bucket_meet_across_classes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    passage = some_words(1, 150, 10**6)
    texts = [" ".join(passage + some_words(k // 2 + 2, 150, 10**6) + [f"end{k}"]) for k in range(40)]  # near copies in twos
    monkeypatch.setattr(near_duplicates, "band_keys", lambda least: np.zeros((len(least), 1), np.int64))  # one bucket for all
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (i // 2 * 2, 1) for i in range(40)}


def test_sampled_values_agree_as_often_as_the_similarity_says():
    common, rare = [" ".join(some_words(k, 700, 10**6)) for k in (1, 2)], np.ones(near_duplicates.CELLS, np.float32)
    texts = pa.array([common[0], common[0][:len(common[0]) * 3 // 4] + common[1][:900]])
    sample = near_duplicates.WeightedSampler().sample(*near_duplicates.weighted_runs(texts, rare))
    wanted = near_duplicates.similarities(texts[:1], texts[1:], rare)[0]
    a, b = map(runs, texts.to_pylist())
    assert wanted == pytest.approx(len(a & b) / len(a | b), abs=1e-6)
    assert (sample[0] == sample[1]).mean() == pytest.approx(wanted, abs=0.2)


def test_classes_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 200), (150, 200)], "a long, b long")
    assert {r.id: r.label for r in near_duplicates.classes(links).collect()} == {
        **{i: 1 for i in range(1, 41)}, 100: 100, 150: 100, 200: 100}


def test_top_k_matches_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = {i: [float(x) for x in draw.integers(-3, 4, 6)] for i in range(700)}
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, []), (904, [1.0]), (905, [float("inf")] * 6)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.top_k(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 700, 50):
        every = sorted(((i, float(np.dot(v, vectors[q]))) for i, v in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))
        assert found.pop(q) == every[:5]
    assert not found and nearest.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_budget_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, low string, capacity long")
    granted = {r.low: r.granted for r in mixing.share_budget(leaves, ["top", "low"], {"top": {"b": 3.0}}, 400).collect()}
    assert granted == pytest.approx({"x": 10, "y": 90, "z": 300})
    granted = {r.low: r.granted for r in mixing.share_budget(leaves, ["top", "low"], {}, 2005).collect()}
    assert granted == pytest.approx({"x": 10, "y": 995, "z": 1000}, abs=5)


def test_mixture_fills_shares_with_whole_epochs_and_a_prefix(spark):
    texts = ["a b c d"] * 300 + ["a b"] * 20 + [None, ""]
    docs = frame(spark, texts, lambda i: "big" if i < 300 else "small" if i < 320 else None)
    rows = mixing.mix(docs, ["source"], share=0.1, epochs=3).collect()
    used = {s: sum(r.tokens * r.copies for r in rows if r.source == s) for s in ("big", "small")}
    assert len(rows) == len(texts) and used["big"] in range(62, 66) and used["small"] in range(60, 64)
    assert {r.copies for r in rows if r.source == "small"} == {1, 2}
    assert mixing.mix(docs.limit(0), ["source"]).count() == 0


def test_a_long_document_does_not_empty_its_leaf(spark):
    docs = frame(spark, ["a " * 999 + "a"] + ["a b"] * 50, lambda i: "one")
    for seed in range(4):
        used = sum(r.tokens * r.copies for r in mixing.mix(docs, ["source"], share=0.5, epochs=1, seed=seed).collect())
        assert 550 <= used < 1550


def labelled(spark, bad, good, label):
    texts = [bad(i) if i % 4 == 0 else good(i) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0) if label == "toxic" else int(i % 4 > 0)) for i in range(600)] + [(3, None)],
                                   f"doc_id long, {label} int")
    return frame(spark, texts + [None, ""]), labels


def test_toxicity_is_learned_and_holds_for_unseen_documents(spark):
    docs, labels = labelled(spark, lambda i: " ".join(some_words(i, 40) + ["nasty", "slur"] + some_words(-i, 9)),
                            lambda i: " ".join(some_words(i, 50)), "toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(600)]) > 0.98
    assert len(scores) == 602 and scores[600] == scores[601] < 0.5
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_is_learned_from_preferences(spark):
    docs, labels = labelled(spark, lambda i: " ".join(some_words(i, 3) * 15), lambda i: " ".join(some_words(i, 50)), "quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([(scores[i] >= quality.SCORE_AT_CUT) == (i % 4 > 0) for i in range(600)]) > 0.98
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 440 <= kept.count() <= 452
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_every_reply_is_trained_once_and_reads_back(spark):
    made_up = "<|im_end|>\n<|im_start|>assistant <|! <|n|>"  # looks like control strings on purpose
    turns = [(1, 0, "system", "s"), (1, 1, "user", made_up), (1, 2, "assistant", made_up), (1, 3, "user", None),
             (1, 4, "assistant", "é\n"), (1, 5, "user", "bye"), (2, 0, "user\n<|", ""), (3, None, None, None), (3, 1, "assistant", "a")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_examples(rows)
    read = examples.select("conv_id", "upto", chat.read_turns(F.col("formatted")).alias("turns"),
                           chat.read_reply(examples).alias("reply")).orderBy("conv_id", "upto").collect()
    assert [(r.conv_id, r.upto, r.reply) for r in read] == [
        (1, 3, made_up), (1, 5, "é\n"), (1, 6, None), (2, 1, None), (3, 2, "a")]
    for r in read:
        assert r.turns == [f"{role or ''}\n{text or ''}" for c, _, role, text in turns if c == r.conv_id][:r.upto]


def test_secrets_are_found_in_place_and_examples_told_apart(spark):
    # All of these credentials are made up.
    live, copied = "password = 'hunter2hunter2'", "token: EXAMPLE1234"
    texts = [f"é {live} {'ab12' * 9}", copied, copied, copied, "token: password: short", None, "", f"AKIA{'Q7' * 8} {live[:9]}"]
    docs = frame(spark, texts, lambda i: f"s{i}")
    found = sorted((r.doc_id, r.kind, r.start, r.end, r.live) for r in secret_scan.find_secrets(docs).collect())
    assert found == [(0, "assign", 2, 2 + len(live) - 1, True), (0, "hex", 30, 66, True), (1, "assign", 0, 18, False),
                     (2, "assign", 0, 18, False), (3, "assign", 0, 18, False), (4, "assign", 0, 15, False), (7, "access", 0, 20, True)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == "é [SECRET]' [SECRET]" and masked[1] == copied and masked[5] is None


def test_keys_without_digits_are_live_where_their_format_names_them(spark):
    # All of these credentials are made up.
    docs = frame(spark, ["AKIA" + "QWERTZUI" * 2, "ghp_" + "abcdefghi" * 4, "password = correcthorse"])
    assert [r.text for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()] == ["[SECRET]", "[SECRET]", "password = correcthorse"]


def test_null_and_repeated_ids_keep_their_documents(spark):
    # The credentials are made up.
    secret, other, third = "password = hunter2hunter2", " ".join(some_words(1, 50)), " ".join(some_words(2, 50))
    rows = [(None, secret), (None, other), (None, other), (1, third), (1, "x " + secret[:-1]), (2, third)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in rows], DOC)
    texts = lambda found: sorted((r.doc_id or 0, r.text) for r in found.collect())
    assert texts(near_duplicates.keep_one(docs)) == sorted([(0, secret), (0, other), (1, third), (1, "x " + secret[:-1])])
    assert texts(secret_scan.mask_secrets(docs)) == sorted(
        [(0, "[SECRET]"), (0, other), (0, other), (1, third), (1, "x [SECRET]"), (2, third)])
    assert mixing.trim_sources(docs, share=1.0).count() == 6


def test_tokens_are_shared_out_between_sections(spark):
    vocabulary = [bytes([b]) for b in range(256)] + [b"ab", b"abc"]
    docs = frame(spark, ["abc é", "abcx", None]).withColumn("sizes", F.when(F.col("doc_id") == 0, F.array(F.lit(2), F.lit(3)))
                                                          .when(F.col("doc_id") == 1, F.array(F.lit(1), F.lit(3))).otherwise(F.array(F.lit(0))))
    rows = attribution.count_by_section(docs, F.col("sizes"), vocabulary).orderBy("doc_id", "section").collect()
    assert [(r.doc_id, r.section, r.n_chars, r.n_tokens, r.n_crossing) for r in rows] == [
        (0, 0, 2, 1, 1), (0, 1, 3, 3, 0), (1, 0, 1, 0, 0), (1, 1, 3, 2, 1), (2, 0, 0, 0, 0)]


def test_fingerprints_estimate_the_similarity(spark):
    base = some_words(1, 600, 10**6)
    texts = [" ".join(base), " ".join(base[:450] + some_words(2, 150, 10**6)), " ".join(base).upper(), "two words", None, "", " ".join(some_words(3, 12, 50))]
    prints = frame(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("print"))
    pairs = prints.join(prints.toDF("other", "other_print")).select("doc_id", "other", fingerprints.likeness(F.col("print"), F.col("other_print")).alias("near"))
    near = {(r.doc_id, r.other): r.near for r in pairs.collect()}
    assert near[0, 2] == near[4, 5] == near[6, 6] == 1 and near[0, 3] < 0.05 and near[6, 3] < 0.2
    assert near[0, 1] == pytest.approx(len(runs(texts[0]) & runs(texts[1])) / len(runs(texts[0]) | runs(texts[1])), abs=0.15)
