"""Encoding equals the public library's merges; decoding returns every text."""

import base64
import gc
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
RANKS = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(PATH, "rb"))}
LIBRARY = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
VOCABULARY = sorted(RANKS, key=RANKS.get)
ENCODER = bpe.Encoder(VOCABULARY)

# Made-up texts with runs of white space, repeats, mixed scripts and control strings.
ODD = ["", " ", "  ", "a  b", "a   b", "a \n b\n", "a\n \nb", "\n\n  x", "x ", "x \n", "it's  we'll'd", "a" * 5000, " " * 300,
       "été çà  là", "日本語 テスト", "🙂🙂 a b", "<|endoftext|>", "12345 678,90", "\x1c \x1d\x85 \x00", "abcabcab" * 50]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_match_the_library(text):
    assert list(ENCODER.encode(text)) == LIBRARY.encode_ordinary(text)


@settings(max_examples=1500, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="ab the\n  'sinoger,.é9", max_size=80))
def test_any_text_matches_the_library(text):
    text = text.encode("utf-8", "ignore").decode()
    assert list(ENCODER.encode(text)) == LIBRARY.encode_ordinary(text)


def test_early_emission_changes_nothing():
    eager = bpe.MergeTransducer(VOCABULARY, emit_every=1)
    for word in (b" information" * 90, b"antidisestablishmentarianism" * 40, b"a" * 3001, b" " * 3000, b"ababa" * 700):
        assert eager.encode(word) == list(LIBRARY._core_bpe.encode_single_piece(word))


def test_characters_split_between_blocks_are_decoded_once():
    ids = LIBRARY.encode_ordinary("naïve 日本 🙂")
    assert "".join(bpe.decode_stream(bpe.Ragged.of(VOCABULARY, np.uint8), (np.array([i]) for i in ids))) == "naïve 日本 🙂"


def test_batches_mix_texts_of_every_kind():
    texts = ODD * 2 + ["word " * 9 + "x" * 500 + " word"]
    assert ENCODER.encode_batch(pa.array(texts)).to_pylist() == [LIBRARY.encode_ordinary(t) for t in texts]
    assert ENCODER.encode_batch(pa.array(["-", *texts, "-"])[1:-1]).to_pylist() == [LIBRARY.encode_ordinary(t) for t in texts]
    own = bpe.Encoder(VOCABULARY, r"\w+|\W+")
    expected = tiktoken.Encoding("words", pat_str=r"\w+|\W+", mergeable_ranks=RANKS, special_tokens={})
    assert own.encode_batch(pa.array(["a b,c  d", ""])).to_pylist() == [expected.encode_ordinary(t) for t in ("a b,c  d", "")]


def test_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(99, None, "x"), (0, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    tokens = bpe.encode_documents(docs, VOCABULARY)
    got = bpe.decode_documents(tokens, VOCABULARY).collect()
    want = {i: t or "" for i, t, _ in rows}
    assert len(got) == len(rows) and all(r.decoded == want[r.doc_id] for r in got)
    assert bpe.encode_documents(docs.limit(0), VOCABULARY).count() == 0


def test_later_jobs_have_the_memory_of_the_encoder(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    assert bpe.encode_documents(docs, VOCABULARY).count() == 40

    def encoders(batches):
        for batch in batches:
            alive = sum(type(x).__name__ == "Encoder" for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([alive] * batch.num_rows, pa.int64())], names=["alive"])

    assert {r.alive for r in docs.repartition(16).mapInArrow(encoders, "alive long").collect()} == {0}


def test_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in bpe.bpe_round_trip(spark, folder).collect():
        ids = LIBRARY.encode_ordinary(docs[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()
