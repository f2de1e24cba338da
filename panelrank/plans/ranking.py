"""Jobs that train, evaluate, persist and apply the LambdaRank ranker."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.ml.ranker import LambdaRankModel, by_size, group_matrices, places, room_for_tasks, train_lambdarank
from panelrank.operators import evaluation as EV
from panelrank.operators import features as FE
from panelrank.operators import signals as SG
from panelrank.plans import common as C
from panelrank.plans.orders import live_panel, live_ranks, universe_and_newest_day
from panelrank.session import new_work_dir, ship_package
from panelrank.sources.sinks import replace_partitions

ROUNDS = 500
LEARNING_RATE = 0.05


@dataclass
class Trained:
    model: LambdaRankModel
    train: DataFrame
    valid: DataFrame
    out_dir: str


def split_features(spark: SparkSession, data_dir: str, bounds=None):
    """Feature panels of the 'train' and 'valid' splits, with symbol codes fitted on
    the training split (unseen symbols take the next code)."""
    panel = C.bar_panel(spark, data_dir)
    keys = C.bar_keys(spark, data_dir)
    if bounds is None:
        bounds = FE.default_split_bounds(keys)
    split = FE.time_split(panel, bounds)
    codes_df = FE.encode_symbols(FE.time_split(keys, bounds).where(F.col("split") == "train"))
    codes = {r["symbol"]: int(r["code"]) for r in codes_df.collect()}
    feats = FE.build_feature_panel(split, by=["split"], codes=codes_df, unseen_code=len(codes))
    train = feats.where(F.col("split") == "train")
    names = [n for n in (bounds or {"train": 0, "valid": 0}) if n != "train"]
    valid = feats.where(F.col("split") == (names[0] if names else "valid"))
    return train, valid, codes


_TRAINED: dict[tuple, Trained] = {}


def train_model(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, bounds=None) -> Trained:
    """Train on the training split and keep the validation split beside the model.

    Training is deterministic, so a model trained in this application on the
    same rows, with the same rounds and bounds, is reused.
    """
    rows = C.kline_rows(spark, data_dir).agg(F.count("*"), F.max("landed_at")).first()
    key = (spark.sparkContext.applicationId, data_dir, tuple(rows), rounds, repr(bounds))
    if key in _TRAINED:
        return _TRAINED[key]
    train, valid, codes = split_features(spark, data_dir, bounds)
    out = new_work_dir(spark, "ranker")
    model = train_lambdarank(spark, train, codes, rounds=rounds, learning_rate=LEARNING_RATE)
    model.save(spark, f"{out}/model")
    _TRAINED[key] = Trained(model, train, valid, out)
    return _TRAINED[key]


def train_ranker(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Train the ranker and score the validation split; writes the model, the
    per-round validation NDCG and the split counts per feature."""
    t = train_model(spark, data_dir, rounds)
    replace_partitions(training_curve(spark, t.model, t.valid), f"{t.out_dir}/training_curve", ["k"])
    replace_partitions(importance(spark, t.model), f"{t.out_dir}/feature_importance", ["feature"])
    scored = t.model.transform(t.valid)
    return scored.select("symbol", "open_time", "score", "return_rank")


def ndcg_parts(label: np.ndarray, sizes: list[tuple[int, int]], most: int = 5) -> np.ndarray:
    """Each label over the best DCG@1..``most`` of its timestamp, for rows in the order of :func:`by_size`."""
    parts = np.zeros((most, len(label)))
    for lab, *outs in group_matrices(sizes, label, *parts):
        gains = np.sort(lab, axis=0)[::-1] / np.log2(np.arange(len(lab)) + 2.0)[:, None]
        for k, out in enumerate(outs, 1):
            out[:] = lab / gains[:k].sum(axis=0)
    return parts


def ndcg_sums(score: np.ndarray, parts: np.ndarray, sizes: list[tuple[int, int]]) -> np.ndarray:
    """Sums over timestamps of NDCG@1.. of ``score``, with the :func:`ndcg_parts` of the labels."""
    sums = np.zeros(len(parts))
    for s, *shares in group_matrices(sizes, score, *parts):
        place = places(s)
        discount = 1 / np.log2(np.arange(len(s)) + 2.0)
        for k, share in enumerate(shares):
            sums[k] += (share * np.where(np.arange(len(s)) <= k, discount, 0.0)[place]).sum()
    return sums


def training_curve(spark: SparkSession, model: LambdaRankModel, valid: DataFrame) -> DataFrame:
    """Validation NDCG@1..5 after every round.

    Whole timestamps meet in a task, which adds a tree at a time to the scores of its rows and
    returns only its sums per round.
    """
    text = model.to_json()
    feats = list(model.features)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = LambdaRankModel.from_json(text)
        total, many, rest = np.zeros((m.rounds, 5)), 0, None
        for pdf in chain(batches, [None]):
            # The last timestamp of a batch can go on in the next.
            rows = pd.concat([p for p in (rest, pdf) if p is not None], ignore_index=True) if rest is not None or pdf is not None else []
            if not len(rows):
                continue
            whole = len(rows) if pdf is None else int(np.searchsorted(rows["time"], rows["time"].iloc[-1]))
            rows, rest = rows.iloc[:whole], rows.iloc[whole:]
            if not len(rows):
                continue
            order, sizes = by_size(rows["time"].to_numpy(), np.arange(len(rows)))
            x, score = np.asfortranarray(rows[feats].to_numpy(dtype=float)[order]), np.zeros(len(rows))
            parts = ndcg_parts(rows["return_rank"].to_numpy(dtype=float)[order], sizes)
            for k, tree in enumerate(m.trees):
                score += tree.predict(x)
                total[k] += ndcg_sums(score, parts, sizes)
            many += sum(groups for _, groups in sizes)
        yield pd.DataFrame({"round": np.repeat(np.arange(1, m.rounds + 1), 5), "k": np.tile(np.arange(1, 6), m.rounds),
                            "total": total.ravel(), "groups": many})

    ship_package(spark)
    labelled = valid.where(F.col("return_rank").isNotNull()).select(F.unix_micros("open_time").alias("time"), "symbol", "return_rank", *feats)
    # A number of tasks of its own, since few rows still take a step per round.
    per_task = labelled.repartition(room_for_tasks(spark), "time").sortWithinPartitions("time", "symbol").mapInPandas(sums, "round int, k int, total double, groups long")
    return per_task.groupBy("round", "k").agg(F.try_divide(F.sum("total"), F.sum("groups")).alias("ndcg")).where("ndcg is not null")


def importance(spark: SparkSession, model: LambdaRankModel) -> DataFrame:
    """Internal nodes per feature over all trees (0 when never used)."""
    counts = {f: 0 for f in model.features}
    for t in model.trees:
        for f in t.feature:
            if f >= 0:
                counts[model.features[f]] += 1
    return spark.createDataFrame([(f, int(n)) for f, n in counts.items()], "feature string, splits bigint")


def ranker_training_curve(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Validation NDCG@1..5 after every boosting round."""
    t = train_model(spark, data_dir, rounds)
    return training_curve(spark, t.model, t.valid)


def feature_importance(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """How often each of the eight features splits a node of the trained ranker."""
    return importance(spark, train_model(spark, data_dir, rounds).model)


def model_roundtrip(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Scores of a later panel before saving and after reloading the model.

    The saved model is read back in a fresh session (its own SQL configuration
    and temporary state) and scores the same feature rows there.
    """
    t = train_model(spark, data_dir, rounds)
    fresh = spark.newSession()
    reloaded = LambdaRankModel.load(fresh, f"{t.out_dir}/model")
    before = t.model.transform(t.valid).select("symbol", "open_time", F.col("score").alias("score_before"))
    after = reloaded.transform(t.valid).select("symbol", "open_time", F.col("score").alias("score_after"))
    return before.join(after, ["symbol", "open_time"])


def ranker_scores_live(spark: SparkSession, data_dir: str, model_path: str | None = None, n: int | None = None,
                       long_theta: float = SG.LONG_THETA, short_theta: float = SG.SHORT_THETA) -> DataFrame:
    """Scores, ranks and legs that a saved ranker gives the newest cross-section.

    Without ``model_path``, a ranker is trained and saved first.  A symbol in neither leg has none.
    """
    path = model_path or f"{train_model(spark, data_dir).out_dir}/model"
    symbols, newest_day = universe_and_newest_day(C.bar_keys(spark, data_dir))
    n = symbols if n is None else n
    ranked = live_ranks(live_panel(spark, data_dir, newest_day), newest_day=newest_day, model=LambdaRankModel.load(spark, path))
    leg = (F.when(F.col("predict_rank") > SG.cutoff(n, long_theta), "long")
           .when(F.col("predict_rank") <= SG.cutoff(n, short_theta), "short"))
    return ranked.select("symbol", "open_time", "score", "predict_rank", leg.alias("leg"))


def holdout_evaluation(spark: SparkSession, data_dir: str, rounds: int = ROUNDS, train_bounds: tuple | None = None,
                       test_bounds: tuple | None = None) -> DataFrame:
    """Train on one range of times, score another, and report its long-short curve and NDCG@5.

    Bounds are the first and last open_time, both included; by default the first 80% of
    timestamps and the rest.
    """
    if (train_bounds is None) != (test_bounds is None):
        raise ValueError("give both bounds or none")
    t = train_model(spark, data_dir, rounds, train_bounds and {"train": train_bounds, "valid": test_bounds})
    n = C.distinct_symbols(C.bar_keys(spark, data_dir))
    scored = t.model.transform(t.valid).withColumn("split", F.lit("test"))
    ranked = SG.predict_rank(scored, by=["split"])
    curve = EV.long_short_spread(EV.cumulative_return(EV.leg_returns(ranked, n, 0.5, 0.5)))
    ndcg5 = EV.ndcg_at(scored, ks=(5,)).first()
    value = float(ndcg5["ndcg"]) if ndcg5 and ndcg5["ndcg"] is not None else None
    return curve.select("open_time", "long_cum", "short_cum", "spread",
                        F.lit(value).cast("double").alias("ndcg5"))
