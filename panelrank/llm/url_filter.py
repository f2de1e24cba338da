"""Judges URLs by rules, and those that no rule fits by what accepted and rejected URLs look like.

Two Markov models over the bytes of URLs, one of those that the rules allow and one
of those that they block, give each byte a probability after the bytes before it.
Their order varies: a context adds to the shorter one's estimate by how often it
occurs, so unknown contexts change nothing.  A URL's score is the mean difference of
both log-likelihoods per byte.  The threshold is the one that tells allowed from blocked URLs
best; for that, each of them is scored by models that only know the half of the URLs it isn't in.

All counts are tables.  Every URL of the corpus adds to them, and they are joined to
the distinct byte sequences of all URLs, so nothing that grows is held by one process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.common import bind, read
from panelrank.session import work_root

#: Bytes before the one that is judged, and how many sightings the estimate of the shorter context counts for.
ORDER, PRIOR = 5, 2.0
#: Width of the score steps among which the threshold is chosen, and the largest score that it can take.
STEP, MOST = 0.01, 8.0
#: Rules name a host, which stands for its subdomains too, and the beginning of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, else null; of equally long ones the first counts."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _sequences(url: Column) -> Column:
    """Every byte with the ``ORDER`` bytes before it; zero bytes stand before the first."""
    padded = F.concat(F.lit(bytes(ORDER)), url.cast("binary"))
    size = F.octet_length(url)
    return F.when(size > 0, bind(padded, lambda b: F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(b, i, F.lit(ORDER + 1)))))


#: Sightings are counted by verdict and half of the URLs.
_COUNTS = [f"{verdict}_{half}" for verdict in ("allow", "block") for half in (0, 1)]


def _log_ratio(levels: Column, halves: Sequence[int]) -> Column:
    """Difference of the models' log-probabilities, from the shortest context to the longest."""
    def chance(verdict: str) -> Column:
        seen = lambda level, of: sum((level[f"{of}{verdict}_{h}"] for h in halves), F.lit(0))
        return F.aggregate(levels, F.lit(1 / 256), lambda p, level: (seen(level, "") + p * PRIOR) / (seen(level, "of_") + PRIOR))
    return F.log(chance("allow")) - F.log(chance("block"))


def sequence_scores(sequences: DataFrame) -> DataFrame:
    """``sequence`` with its log-ratio by all URLs (``full``) and without each half (``without_0``, ``without_1``).

    ``sequences`` has distinct sequences with their counts.
    """
    ends = F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.struct(
        n.alias("size"), F.substring("sequence", -n, n).alias("end")))
    parts = sequences.select("sequence", *_COUNTS, F.inline(ends))
    # A context has at most 256 next bytes.
    context = Window.partitionBy(F.substring("end", F.lit(1), F.octet_length("end") - 1), "size")
    known = parts.groupBy("size", "end").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    known = known.select("size", "end", F.struct("size", *_COUNTS, *[F.sum(c).over(context).alias(f"of_{c}") for c in _COUNTS]).alias("level"))
    parts = parts.select("sequence", "size", "end")
    # There are 256 + 256**2 sequences of up to two bytes at most; many longer ones share each, so these few go to all tasks.
    joined = (parts.where("size <= 2").join(F.broadcast(known.where("size <= 2")), ["size", "end"])
              .union(parts.where("size > 2").join(known.where("size > 2"), ["size", "end"])))
    levels = F.array_sort(F.collect_list("level"))
    return joined.groupBy("sequence").agg(levels.alias("levels")).select(
        "sequence", _log_ratio(F.col("levels"), (0, 1)).alias("full"), _log_ratio(F.col("levels"), (1,)).alias("without_0"),
        _log_ratio(F.col("levels"), (0,)).alias("without_1"))


def best_threshold(scored: DataFrame) -> float:
    """The score from which on URLs are allowed, in the middle of those with the fewest errors, both verdicts weighing the same.

    ``scored`` (verdict, score) has URLs whose verdict is known; without any of one verdict it is 0.
    """
    step = F.round(F.least(F.greatest("score", F.lit(-MOST)), F.lit(MOST)) / STEP).cast("int")
    rows = scored.groupBy(step.alias("step")).agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).collect()
    allowed, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not allowed or not blocked:
        return 0.0
    lost = passed = 0
    errors = []
    for step, allow, block in sorted([*map(tuple, rows), (round(MOST / STEP) + 1, 0, 0)]):
        errors.append((round(lost / allowed + (blocked - passed) / blocked, 12), step))
        lost, passed = lost + allow, passed + block
    steps = [step for error, step in errors if error == min(errors)[0]]
    at = errors.index((min(errors)[0], steps[len(steps) // 2]))
    # Any score above the step before does the same; the middle of the gap is furthest from both sides.
    return STEP * (errors[at][1] + errors[max(at - 1, 0)][1]) / 2


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """The pages with ``judged``: struct of host, path, rule (null if none fits), score (null if one does) and verdict.

    A URL that is null or empty has score 0.  Repeated rows are judged alike; other columns stay as they are.
    """
    work_root(pages.sparkSession)
    url = F.coalesce(pages[url_col].cast("string"), F.lit(""))
    host, path = host_and_path(url)
    rows = (pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), url.alias("url"), host.alias("host"), path.alias("path"))
            .withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
            .withColumn("half", F.pmod(F.xxhash64("url"), F.lit(2)).cast("int")))
    # Equal URLs get equal scores, so each is scored once and counts as often as it occurs.
    urls = rows.groupBy("url", "half", "ruled.verdict").agg(F.count("*").alias("rows")).withColumn("key", F.xxhash64("url", F.lit(1)))
    places = urls.select("key", "half", "verdict", "rows", F.explode(_sequences(F.col("url"))).alias("sequence"))
    counts = [F.sum(F.when((F.col("verdict") == c[:5]) & (F.col("half") == int(c[-1])), F.col("rows")).otherwise(0)).alias(c) for c in _COUNTS]
    scores = sequence_scores(places.groupBy("sequence").agg(*counts).checkpoint())
    of_half = F.when(F.col("verdict").isNull(), F.col("full")).when(F.col("half") == 0, F.col("without_0")).otherwise(F.col("without_1"))
    found = (places.join(scores, "sequence").groupBy("key").agg(F.avg(of_half).alias("score"), F.first("verdict").alias("verdict"),
                                                              F.first("rows").alias("rows")).checkpoint())
    threshold = best_threshold(found.where("verdict is not null"))
    new = found.where("verdict is null").select("key", "score")
    fits = F.col("ruled").isNotNull()
    score = F.when(~fits, F.coalesce("score", F.lit(0.0)))
    verdict = F.when(fits, F.col("ruled.verdict")).when(score >= threshold, "allow").otherwise("block")
    return rows.withColumn("key", F.xxhash64("url", F.lit(1))).join(new, "key", "left").select(
        "row.*", F.struct("host", "path", "ruled.rule", score.alias("score"), verdict.alias("verdict")).alias("judged"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by which rule, and the score of URLs that no rule fits."""
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", *[f"judged.{c}" for c in ("host", "path", "rule", "verdict", "score")])
