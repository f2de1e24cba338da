"""Near-duplicate documents by consistent weighted sampling of their TF-IDF word runs.

Runs of five words are weighted by how often they occur in the document and how
rare they are in the corpus.  Improved consistent weighted sampling draws 64
values per document; two documents agree in each with a chance equal to the
weighted Jaccard similarity of their runs.  Documents that agree in all four
values of one of 16 bands are candidates, and the similarity itself decides.
Links join documents to classes.  Candidates are first compared with a few central
ones of their band only; those that are in different classes after that are all
compared with each other, so that no link between classes is missed.

Runs count as rare while less than half of all documents hold them.  Beyond that
their weight falls.  With a lower bound, the runs that a large group of near
copies shares would weigh less than its edits, and the group would fall apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm import words
from panelrank.llm.common import ROW_KEY, map_texts, read, texts, with_key
from panelrank.session import ship_package, work_root

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_SIZE = 16, 4
#: Share of all documents from which on a run counts as common.
COMMON = 0.5
#: Document counts are kept by hash cell; runs that share one add less than a hundredth of COMMON for usual texts.
CELLS, CHUNK = 1 << 19, 1 << 13
#: Rows of the tables of random numbers; two rows, chosen by different bits, make the numbers of one run.
TABLE_ROWS = 1 << 14
#: Documents of a bucket that all others are compared with.
REPRESENTATIVES = 3
#: Documents of a bucket that one task compares with as many others, on average.
BLOCK_ROWS = 4096
SKETCH_CELLS = 256
#: Size of the bitmap that picks the texts to compare; with far more ids than bits it lets all texts pass.
FILTER_BITS = 1 << 27


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash cell, counted over all documents; 1 for rare runs."""
    ship_package(docs.sparkSession)
    names = ["chunk", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for start, end in words.slices(batch.column("text")):
                runs, _, _ = words.shingle_sets(batch.column("text").slice(start, end - start), SHINGLE_WORDS)
                counts += np.bincount(runs.astype(np.int64) % CELLS, minlength=CELLS)
        parts = [documents.to_bytes(8, "little"), *(part.astype(np.int64).tobytes() for part in counts.reshape(-1, CHUNK))]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(parts) - 1), pa.int32()), pa.array(parts, pa.binary())], names=names)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=names)

    schema = "chunk int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(total, schema).collect()
    sums = {row.chunk: np.frombuffer(row.counts, np.int64) for row in parts}
    documents = max(int(sums[-1][0]), 1) if sums else 1
    counts = np.concatenate([sums[c] for c in range(CELLS // CHUNK)]) if sums else np.zeros(CELLS)
    return (np.log1p(1 / np.maximum(counts / documents, COMMON)) / np.log1p(1 / COMMON)).astype(np.float32)


def weighted_runs(column: pa.Array, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text, their weights, and where each text's part starts."""
    runs, counts, at = words.shingle_sets(column, SHINGLE_WORDS)
    return runs, (1 + np.log(counts.astype(np.float32))) * rare[runs.astype(np.int64) % CELLS], at


class WeightedSampler:
    """Improved consistent weighted sampling with numbers from fixed tables."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = (TABLE_ROWS, BANDS * BAND_SIZE)
        self.rate = draw.gamma(2, size=shape).astype(np.float32)
        self.shift = draw.random(shape, np.float32)
        # The second gamma variate is a sum of two exponential ones, each from a row of its own.
        self.first, self.second = draw.exponential(size=(2, *shape)).astype(np.float32)
        self.scale = self._scale(self.rate, self.shift, np.float32(0))

    @staticmethod
    def _scale(rate: np.ndarray, shift: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        return np.exp(rate * (shift - np.floor(log_weight / rate + shift)) - rate)

    def sample(self, runs: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One row of least values per text; texts without runs have infinite ones.

        Runs that agree in the least value are the same run at the same step of
        its weight, so the value stands for both.
        """
        least = np.full((len(at) - 1, self.rate.shape[1]), np.inf, np.float32)
        for low in range(0, len(runs), 4096):
            part = runs[low:low + 4096].astype(np.int64)
            one, two = part % TABLE_ROWS, part // CELLS % TABLE_ROWS
            scale = self.scale[one]
            odd = np.flatnonzero(weights[low:low + 4096] != 1)
            scale[odd] = self._scale(self.rate[one[odd]], self.shift[one[odd]], np.log(weights[low + odd])[:, None])
            values = (self.first[one] + self.second[two]) * scale
            a, z = np.searchsorted(at, low, "right") - 1, np.searchsorted(at, low + len(part), "left")
            some = np.arange(a, z)[np.diff(np.clip(at[a:z + 1], low, low + len(part))) > 0]
            least[some] = np.minimum(least[some], np.minimum.reduceat(values, np.maximum(at[some] - low, 0)))
        return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    bits = np.ascontiguousarray(least).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for k in range(BAND_SIZE):
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return keys.view(np.int64)


def similarities(a: pa.Array, b: pa.Array, rare: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    out = []
    for start, end in words.slices(a):
        sides = []
        for column in (a, b):
            runs, weights, at = weighted_runs(column.slice(start, end - start), rare)
            pair = np.repeat(np.arange(end - start), np.diff(at))
            sides.append((pair << 52 | runs.astype(np.int64), weights, pair))
        (runs, weights, pair), (others, other_weights, other_pair) = sides
        place = np.minimum(np.searchsorted(others, runs), max(len(others) - 1, 0))
        both = np.flatnonzero(others[place] == runs) if len(others) else np.empty(0, np.int64)
        common = np.bincount(pair[both], np.minimum(weights[both], other_weights[place[both]]), end - start)
        every = np.bincount(pair, weights, end - start) + np.bincount(other_pair, other_weights, end - start) - common
        out.append(common / np.maximum(every, 1e-9))
    return np.concatenate(out) if out else np.empty(0)


def candidate_pairs(banded: DataFrame) -> DataFrame:
    """Pairs (a < b) of ``banded`` rows (id, key) to compare.

    Not all pairs of a bucket: each of its documents is compared with those that
    share the most buckets with others, one for each third of the ids.  In a group
    of near copies these are the least edited ones, most like all the rest.
    """
    shared = banded.join(banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")
    central = (shared.groupBy("id").agg(F.sum("size").alias("reach"), F.collect_list("key").alias("keys"))
               .select("id", "reach", F.explode("keys").alias("key")))
    leaders = (central.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(REPRESENTATIVES)))
               .agg(F.max(F.struct("reach", -F.col("id"))).alias("best"))
               .groupBy("key").agg(F.collect_list(-F.col("best.col2")).alias("leaders")))
    return (shared.join(leaders, "key").select("id", F.explode("leaders").alias("leader")).where("id != leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def agreeing(similarity: float) -> int:
    """How many sampled values two texts of this similarity share at least; fewer happen once in over a million pairs."""
    many = BANDS * BAND_SIZE
    return max(1, int(many * similarity - 5.4 * (many * similarity * (1 - similarity)) ** 0.5))


def sketch(runs: np.ndarray, weights: np.ndarray, text_of: np.ndarray, many: int) -> np.ndarray:
    """The weights of each text's runs, summed by hash cell and rounded up.

    Two texts share at most the sum of the smaller values of their cells.
    """
    cells = np.bincount(text_of * SKETCH_CELLS + runs.astype(np.int64) % SKETCH_CELLS, weights, many * SKETCH_CELLS)
    return (np.minimum(cells, 60_000) * (1 + 2 ** -10)).astype(np.float16).reshape(-1, SKETCH_CELLS)


def possible_pairs(block: pa.Table, similarity: float) -> pa.Table:
    """Pairs (a < b) of a block's rows (id, class, side, sample, sketch, weight) whose samples and sketches allow the similarity.

    Only rows of different classes are paired, and of different sides if there are two.
    """
    ids, label, side = (block.column(c).to_numpy() for c in ("id", "class", "side"))
    samples = np.frombuffer(b"".join(block.column("sample").to_pylist()), np.uint8).reshape(len(ids), -1)
    cells = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.float16).reshape(len(ids), -1)
    weight, least = block.column("weight").to_numpy(), agreeing(similarity)
    one, two = (np.flatnonzero(side == s) for s in (side.min(), side.max()))
    found = [np.empty((0, 2), np.int64)]
    for k, i in enumerate(one):
        others = two[k + 1:] if side.min() == side.max() else two
        others = others[label[others] != label[i]]
        others = others[(samples[others] == samples[i]).sum(axis=1) >= least]
        common = np.minimum(cells[others], cells[i]).sum(axis=1, dtype=np.float32)
        full = np.maximum(weight[others], weight[i]) > 60_000  # too heavy for the sketch to tell
        others = others[full | (common >= (similarity - 1e-3) * (weight[others] + weight[i] - common))]
        found.append(np.stack((np.minimum(ids[others], ids[i]), np.maximum(ids[others], ids[i])), axis=1))
    pairs = np.concatenate(found)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def remaining_pairs(banded: DataFrame, labels: DataFrame, samples: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a < b) that share a bucket of ``banded`` (id, key, weight), are in different classes and can be similar.

    ``labels`` (id, label) has the classes of linked ids; others are their own.  ``samples`` has each id's ``sample``, ``sketch`` and ``weight``.

    Similar texts weigh nearly the same, so a bucket is cut by weight into steps as wide as the similarity
    allows, and only neighbouring steps meet.  A bucket's largest class is only compared with
    the rest.  Steps are dealt to blocks, so that no task holds a whole bucket.
    """
    step = F.floor(F.log("weight") / F.lit(-np.log(similarity - 1e-4))).cast("int")
    known = banded.join(labels, "id", "left").select("id", "key", step.alias("step"), F.coalesce("label", "id").alias("class"))
    mixed = (known.groupBy("key", "class").agg(F.count("*").alias("size")).groupBy("key")
             .agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("all")).where("main.size < all and all > 2"))
    members = known.join(mixed, "key").select("id", "key", "class", "step", (F.col("class") == F.col("main.class")).alias("in_main")).checkpoint()
    parts = (members.groupBy("key", "step", "in_main").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
             .groupBy("key").agg(F.collect_list(F.struct("step", "in_main", "parts")).alias("all")))
    near = F.filter("all", lambda u: (F.abs(u["step"] - F.col("step")) <= 1) & ~(u["in_main"] & F.col("in_main")))
    unit = lambda step, in_main, part: F.struct(step.alias("step"), in_main.alias("in_main"), part.cast("int").alias("part"))
    others = F.flatten(F.transform(near, lambda u: F.transform(F.sequence(F.lit(0), u["parts"] - 1), lambda p: unit(u["step"], u["in_main"], p))))
    own_parts = F.filter("all", lambda u: (u["step"] == F.col("step")) & (u["in_main"] == F.col("in_main")))[0]["parts"]
    own = unit(F.col("step"), F.col("in_main"), F.pmod(F.xxhash64("id"), own_parts))
    dealt = (members.join(parts, "key").select("id", "key", "class", own.alias("own"), F.explode(others).alias("other"))
             .join(samples, "id").select("id", "key", "class", "sample", "sketch", "weight", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                                         (F.col("own") > F.col("other")).cast("int").alias("side")))
    return dealt.groupBy("key", "low", "high").applyInArrow(lambda block: possible_pairs(block, similarity), "a long, b long").distinct()


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` (id, ...) whose id is among ``ids``, and a few others: a bitmap of fixed size tells them apart without a shuffle."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, cast(at % 8 as int)) & 1") == 1
    found = rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
    return found.withColumn("at", at).withColumn("byte", byte).where(is_set).select(rows.columns)


def classes(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that ``links`` (a, b) connect it with, for all linked ids."""
    work_root(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").checkpoint()
    labels = edges.groupBy("id").agg(F.least("id", F.min("other")).alias("label")).checkpoint()
    while True:
        near = (edges.join(labels.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near")))
        lower = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("lower"))
        # The label is a document too: take over the label that it has by now.
        jumped = lower.join(labels.toDF("lower", "next"), "lower").select("id", "label", F.least("lower", "next").alias("next"))
        jumped = jumped.checkpoint()
        done = jumped.where("next != label").isEmpty()
        labels = jumped.select("id", F.col("next").alias("label"))
        if done:
            return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Each document's class: doc_id, class_id (its smallest doc_id), links (to other texts it was compared with).

    Equal texts share a class.  Texts without words are alike only if equal; a null
    text counts as empty.  Other columns are ignored, and repeated rows come out
    as often as they occur.  Texts that share an id count as one document, which is similar to whatever any of them is
    similar to.  Rows without an id take the class of equal texts that have one, or none.
    """
    spark = docs.sparkSession
    work_root(spark)
    whole = texts(docs, id_col, text_col)
    rare = spark.sparkContext.broadcast(rarity(whole))

    def make_keys():
        sampler = WeightedSampler()

        def keys(column: pa.Array) -> list[pa.Array]:
            bands, samples, sketches, weights_of = [], [], [], []
            for start, end in words.slices(column):
                runs, weights, at = weighted_runs(column.slice(start, end - start), rare.value)
                least = sampler.sample(runs, weights, at)
                some = np.diff(at) > 0
                bands += [row if there else None for row, there in zip(band_keys(least), some)]
                samples += [row.tobytes() for row in words.mix(least.view(np.uint32).astype(np.uint64)).astype(np.uint8)]
                text_of = np.repeat(np.arange(end - start), np.diff(at))
                sketches += [row.tobytes() for row in sketch(runs, weights, text_of, end - start)]
                weights_of.append(np.bincount(text_of, weights, end - start))
            return [pa.array(bands, pa.list_(pa.int64())), pa.array(samples, pa.binary()), pa.array(sketches, pa.binary()), pa.array(np.concatenate([[], *weights_of]))]

        return keys

    copy = F.unhex(F.md5(F.col("text").cast("binary"))).alias("copy")
    marked = map_texts(whole.withColumn("copy", copy), "keys array<long>, sample binary, sketch binary, weight double", make_keys, keep="doc_id,copy").checkpoint()
    first_of = lambda c: F.first(c).alias(c)
    originals = marked.groupBy("copy").agg(F.min("doc_id").alias("id"), *map(first_of, ("keys", "sample", "sketch", "weight"))).checkpoint()
    banded = originals.select("id", "weight", F.explode("keys").alias("key"))
    samples = originals.select("id", "sample", "sketch", "weight")

    def alike(pairs: DataFrame) -> DataFrame:
        """Pairs that share enough sampled values to be similar."""
        for name in ("a", "b"):
            pairs = pairs.join(samples.select(F.col("id").alias(name), F.col("sample").alias(f"{name}_sample")), name)
        return map_texts(pairs, "shared int", lambda: lambda a, b: [pa.array(np.array(
            [np.count_nonzero(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) for x, y in zip(a.to_pylist(), b.to_pylist())], np.int32))],
            keep="a,b", inputs=("a_sample", "b_sample")).where(F.col("shared") >= agreeing(similarity)).select("a", "b").checkpoint()

    def compare(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are similar."""
        named = with_ids(whole.select(F.col("doc_id").alias("id"), "text"), pairs.select(F.explode(F.array("a", "b")).alias("id")))
        text_of = lambda name: named.select(F.col("id").alias(name), F.col("text").alias(f"{name}_text"))
        return map_texts(pairs.join(text_of("a"), "a").join(text_of("b"), "b"), "similarity double",
                         lambda: lambda a, b: [pa.array(similarities(a, b, rare.value))],
                         keep="a,b", inputs=("a_text", "b_text")).where(F.col("similarity") >= similarity).select("a", "b").distinct().checkpoint()

    compared = alike(candidate_pairs(banded.select("id", "key")))
    near = compare(compared)
    first = classes(near).checkpoint()
    rest = compare(remaining_pairs(banded, first, samples, similarity).join(compared, ["a", "b"], "left_anti").checkpoint())
    links = near.union(rest)
    # The rest joins whole classes, each known by its smallest id.
    label_of = lambda name: first.select(F.col("id").alias(name), F.col("label").alias(f"{name}_label"))
    between = rest.join(label_of("a"), "a", "left").join(label_of("b"), "b", "left").select(
        F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    joined = classes(between).toDF("class", "lowest")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    labels = (originals.select("id").join(first, "id", "left").select("id", F.coalesce("label", "id").alias("class"))
              .join(joined, "class", "left").select("id", F.coalesce("lowest", "class").alias("label")))
    known = (originals.select("copy", "id").join(labels, "id", "left").join(degree, "id", "left")
             .select("copy", F.col("label").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
    return marked.select("doc_id", "copy").join(known, "copy").select("doc_id", "class_id", "links")


def keep_one(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class, with all columns.

    A null id counts as the largest.  Different texts may share an id; of rows that
    repeat both, one stays.
    """
    keyed = with_key(docs)
    found = near_duplicates(keyed, ROW_KEY).groupBy(F.col("doc_id").alias(ROW_KEY)).agg(F.min("class_id").alias("class"), F.count("*").alias("rows"))
    ids = keyed.groupBy(ROW_KEY).agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", ROW_KEY, "rows")).alias("first")
    kept = found.join(ids, ROW_KEY).groupBy("class").agg(first).select(f"first.{ROW_KEY}", "first.rows").checkpoint()
    once = keyed.join(kept.where("rows = 1"), ROW_KEY, "left_semi")
    repeated = keyed.join(kept.where("rows > 1"), ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])
    return once.union(repeated).select(docs.columns)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
