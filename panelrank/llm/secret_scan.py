"""Finds credentials in texts and tells copied examples from live ones by who uses them.

A value that many owners have is an example from some manual; one that a single
owner has, and that doesn't look like a word, is probably live.  So the scan first finds all
candidates, then counts over the whole corpus in how many repositories and with
how many owners each value occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.common import ROW_KEY, read, with_key
from panelrank.session import work_root

#: Kind, pattern, group that holds the value, its least length. The kinds' order breaks ties between spans.
BASE_PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Formats that name their issuer, reported where the value is live.
ISSUED_PATTERNS = (
    ("issued", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
               r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 16),
)
KINDS = {kind: k for k, (kind, *_) in enumerate(BASE_PATTERNS + ISSUED_PATTERNS)}
#: A value that this many owners have is an example.
EXAMPLE_OWNERS = 3


def _guard(pattern: str, least: int, group: int) -> str:
    """A pattern that finds the texts with a match worth keeping; for bare runs, one of the least length."""
    return pattern[:-1] + f"{{{least - 4 * pattern.startswith('AKIA')},}}" if group == 0 and pattern.endswith("]+") else pattern


def _pieces(text: Column, pattern: str, group: int, least: int) -> Column:
    """Per match in order: length of the text since the match before, the match, and its value."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    found = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), value.alias("value")),
                        lambda x: F.struct(F.char_length(x["gap"]).alias("gap"), F.char_length(x["match"]).alias("size"),
                                           F.when(F.char_length(x["value"]) >= least, x["value"]).alias("value")))
    return F.when(text.rlike(_guard(pattern, least, group)), found)


def find_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """One row per candidate: doc_id, owner, repository, kind, start, end (code points, exclusive) and value.

    Matches of a kind don't overlap, the leftmost counts, and those with a short
    value are dropped.  Rows that repeat a document's id and text give its
    candidates once.  Null texts have none.
    """
    text = F.col("text")
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"),
                       docs[owner_col].cast("string").alias("owner"), docs[repository_col].cast("string").alias("repository"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), _pieces(text, pattern, group, least).alias("pieces"))
                      for kind, pattern, group, least in BASE_PATTERNS + ISSUED_PATTERNS])
    found = (rows.select("doc_id", "owner", "repository", "text", F.explode(kinds).alias("k")).where("k.pieces is not null")
             .select("doc_id", "owner", "repository", F.xxhash64("text").alias("version"), "k.kind", F.posexplode("k.pieces"))
             .where("col.size is not null"))
    # Places within a text are running sums, taken over rows so that a long text with many matches stays cheap.
    one_text = Window.partitionBy("doc_id", "version", "kind", "owner", "repository", "copy").orderBy("pos")
    copy = Window.partitionBy("doc_id", "version", "kind", "owner", "repository", "pos").orderBy("col.gap")
    until = F.sum(F.col("col.gap") + F.col("col.size")).over(one_text)
    return (found.withColumn("copy", F.row_number().over(copy)).withColumn("end", until.cast("long"))
            .where("copy = 1 and col.value is not null")
            .select("doc_id", "owner", "repository", "kind", (F.col("end") - F.col("col.size")).alias("start"), "end", "col.value"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Candidates with the SHA-256 of their value instead of it, its spread over the corpus, and ``live``.

    ``live`` marks values that fewer than ``example_owners`` owners have; assigned
    ones, which can be plain words, must also mix letters with digits.  Issuer
    formats are listed only where live.  A null owner or repository counts as none.
    """
    found = (find_candidates(docs, id_col, text_col, owner_col, repository_col)
             .withColumn("random", (F.col("kind") != "assign") | (F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")))
             .withColumn("value", F.sha2(F.col("value").cast("binary"), 256)))
    work_root(docs.sparkSession)
    found = found.checkpoint()  # few rows from a costly scan that is used twice
    # One row per value and user first, so a value that everybody has is no burden.
    spread = (found.groupBy("value", "owner", "repository").agg(F.lit(1)).groupBy("value")
              .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    return (found.join(spread, "value").withColumn("live", F.col("random") & (F.col("owners") < example_owners))
            .where(F.col("live") | F.col("kind").isin([k for k, *_ in BASE_PATTERNS]))
            .select("doc_id", "kind", "start", "end", F.col("value").alias("value_sha256"), "repositories", "owners", "live"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many base matches of each kind, and all spans; a source is an owner, its languages are repositories."""
    docs = read(spark, data_dir, "documents").withColumn("repository", F.concat_ws("/", "source", "lang"))
    place = F.struct("start", F.element_at(F.create_map(*[F.lit(x) for p in KINDS.items() for x in p]), F.col("kind")).alias("rank"),
                     "end", "kind")
    base = [kind for kind, *_ in BASE_PATTERNS]
    spans = (find_secrets(docs, repository_col="repository").groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in base],
        F.collect_list(F.when(F.col("kind").isin(base), place)).alias("base"), F.collect_list(place).alias("all"),
        F.count_if("live").alias("n_live")))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*(f"n_{k}" for k in base), "n_live")]
    listed = {c: F.coalesce(_listed(F.col(c)), F.lit("")) for c in ("base", "all")}
    return docs.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", *counts[:3], F.sha2(listed["base"].cast("binary"), 256).alias("base_sha256"), listed["all"].alias("spans"), counts[3])


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with their live secrets replaced by ``mask``, columns as before; examples that many owners share stay."""
    keyed = with_key(docs)
    spans = (find_secrets(keyed, ROW_KEY).where("live").groupBy(F.col("doc_id").alias(ROW_KEY))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    # Where spans overlap, each starts no earlier than the furthest end before it.
    cut = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), lambda done, s: F.when(
        s["end"] <= done["at"], done).otherwise(F.struct(
            s["end"].alias("at"), F.concat(done["text"], F.when(s["start"] >= done["at"], F.concat(
                F.substring("text", (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mask))
            ).otherwise(F.lit(""))).alias("text"))))
    masked = F.concat(cut["text"], F.substring("text", (cut["at"] + 1).cast("int"), F.char_length("text")))
    text = F.when(F.col("spans").isNotNull(), masked).otherwise(F.col("text"))
    return keyed.join(spans, ROW_KEY, "left").withColumn("text", text).select(docs.columns)
