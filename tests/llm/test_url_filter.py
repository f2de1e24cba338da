"""Rules and language models of the URL filter against plain Python, on URLs made up for the test."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelrank.llm import url_filter as U

RULES = [("allow", "good.org/"), ("block", "good.org/bad/"), ("block", "spam.net/")]


def chances(urls):
    """The probability of a byte after the bytes before it, by counting in all ``urls``."""
    seen, contexts = Counter(), Counter()
    for url in urls:
        padded = bytes(U.ORDER) + url.encode()
        for i in range(U.ORDER, len(padded)):
            for k in range(U.ORDER + 1):
                seen[padded[i - k:i + 1]] += 1
                contexts[padded[i - k:i], k] += 1

    def chance(sequence):
        p = 1 / 256
        for k in range(U.ORDER + 1):
            end = sequence[len(sequence) - k - 1:]
            p = (seen[end] + U.PRIOR * p) / (contexts[end[:-1], k] + U.PRIOR)
        return p

    return chance


def score(url, allowed, blocked):
    padded, a, b = bytes(U.ORDER) + url.encode(), chances(allowed), chances(blocked)
    parts = [padded[i:i + U.ORDER + 1] for i in range(len(padded) - U.ORDER)]
    return sum(math.log(a(p) / b(p)) for p in parts) / len(parts) if parts else 0.0


def test_hosts_paths_and_longest_rules(spark):
    cases = {"HTTPS://Www.Good.ORG/Bad/x?y#z": ("www.good.org", "/Bad/x", "good.org/"), "x://good.org/bad/": ("good.org", "/bad/", "good.org/bad/"),
             "x://notgood.org/": ("notgood.org", "/", None), "x://good.org": ("good.org", "", None), "x://good.org?/bad/": ("good.org", "", None),
             "good.org/bad/": ("", "", None), "": ("", "", None), None: ("", "", None), "a://b://good.org/": ("b:", "//good.org/", None),
             "x://spam.net/#/": ("spam.net", "/", "spam.net/")}
    rows = spark.createDataFrame([(i, u, "p", "h") for i, u in enumerate(cases)], "page_id long, url string, path string, host string")
    got = {r.page_id: r for r in U.judge_urls(rows, RULES).collect()}
    assert [(got[i].judged.host, got[i].judged.path, got[i].judged.rule) for i in range(len(cases))] == list(cases.values())
    assert all(r.path == "p" and r.judged.verdict in ("allow", "block") for r in got.values())
    assert U.judge_urls(rows.limit(0), RULES).count() == 0


def test_scores_equal_counted_models_and_separate_the_rest(spark):
    draw = random.Random(3)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randrange(4, 9)))
    good, bad = (lambda: f"{word('abcd')}/{word('abcd')}"), (lambda: f"{word('wxyz')}-{word('wxyz')}")
    allowed = [f"http://good.org/{good()}" for _ in range(60)]
    blocked = [f"http://spam.net/{bad()}" for _ in range(40)]
    new = [f"http://new.com/{good()}" for _ in range(10)] + [f"http://new.com/{bad()}" for _ in range(10)] + ["http://é.com/ü" * 400, ""]
    urls = allowed + blocked + blocked[:5] + new  # some are there twice
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [r.judged for r in U.judge_urls(rows, RULES).orderBy("page_id").collect()]
    for url, judged in zip(new, got[105:]):
        assert judged.score == pytest.approx(score(url, allowed, blocked + blocked[:5]), abs=1e-9)
    assert [j.verdict for j in got[105:125]] == ["allow"] * 10 + ["block"] * 10
    assert [j.verdict for j in got[:105]] == ["allow"] * 60 + ["block"] * 45


def test_threshold_lies_between_the_verdicts(spark):
    scored = lambda rows: spark.createDataFrame(rows, "verdict string, score double")
    assert 0.1 < U.best_threshold(scored([("block", -1.0), ("block", 0.1), ("allow", 0.5), ("allow", 2.0)])) <= 0.5
    assert U.best_threshold(scored([("allow", 3.0)])) == 0.0
    assert 2.5 < U.best_threshold(scored([("allow", float(i)) for i in range(5)] + [("block", 2.5)])) <= 3  # one of one blocked outweighs three of five
