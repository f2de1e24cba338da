"""Token counts of the sections of documents that are encoded once, as a whole.

Encoding sections one by one gives other tokens than the whole text has.  So the
whole text is encoded, each token is mapped to the characters it stands for, and
the tokens' spans are joined with the sections' spans.  A token that crosses a
boundary belongs to the section that holds its middle byte, the earlier of two.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.bpe import SPLIT_PATTERN, load_ranks
from panelrank.llm.common import map_texts, read


def paragraph_sizes(text: Column) -> Column:
    """Code points of each paragraph, with the line end that closes it."""
    lines = F.split(text, "\n", -1)
    return F.transform(lines, lambda line, i: F.char_length(line) + F.when(i < F.size(lines) - 1, 1).otherwise(0))


def count_by_section(docs: DataFrame, sizes: Column, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section: doc_id, section (from 0), n_chars, n_tokens, and n_crossing of these that reach into others.

    ``sizes`` holds the code points of consecutive sections that make up the text,
    such as its paragraphs or the fields that were joined to it.  Characters
    beyond them belong to the last section.  A null text counts as empty, a
    document without sections gives no rows, and repeated rows are counted as
    often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    whole = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                        F.coalesce(sizes, F.array()).cast("array<int>").alias("sizes"))

    def make():
        encoder = tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                                    mergeable_ranks={token: i for i, token in enumerate(shared.value)})
        token_bytes = np.array(list(map(len, shared.value)), np.int64)

        def count(column: pa.Array, sections: pa.Array) -> list[pa.Array]:
            inside, crossing = [], []
            for text, of_text in zip(column, sections):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # where each character starts
                ends = chars[np.minimum(np.cumsum(of_text.values.to_numpy()), len(chars) - 1)]
                stops = np.cumsum(token_bytes[encoder.encode_ordinary(text.as_py())])
                starts = np.concatenate(([0], stops))[:-1]
                home = np.minimum(np.searchsorted(ends, (starts + stops - 1) // 2, "right"), max(len(ends) - 1, 0))
                crosses = np.searchsorted(ends, starts, "right") != np.searchsorted(ends, stops - 1, "right")
                inside.append(np.bincount(home, minlength=len(ends))[:len(ends)])
                crossing.append(np.bincount(home[crosses], minlength=len(ends))[:len(ends)])
            return [pa.array(x, pa.list_(pa.int64())) for x in (inside, crossing)]

        return count

    counted = map_texts(whole, "tokens array<long>, crossing array<long>", make, keep="doc_id,sizes",
                        inputs=("text", "sizes"))
    return counted.select("doc_id", F.posexplode(F.arrays_zip("sizes", "tokens", "crossing"))).select(
        "doc_id", F.col("pos").alias("section"), F.col("col.sizes").alias("n_chars"),
        F.col("col.tokens").alias("n_tokens"), F.col("col.crossing").alias("n_crossing"))


def paragraph_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every paragraph of every document."""
    docs = read(spark, data_dir, "documents")
    vocabulary = load_ranks(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_by_section(docs, paragraph_sizes(F.coalesce("text", F.lit(""))), vocabulary)
