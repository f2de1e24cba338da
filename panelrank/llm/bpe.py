"""Byte-level BPE as a lazily determinised finite-state transducer.

A rank file lists the byte strings of a vocabulary in merge order.  Encoding a
piece of text by repeated lowest-rank merges gives, for every prefix of the
piece, exactly one last token, and two tokens tell by themselves whether one may
follow the other.  So encoding needs one pass over the bytes.  A state holds the bytes that may
still be part of a token, and the last token of each prefix that ends among them;
that decides the last token after any further byte.  Tokens are emitted once all
ways to go on agree on them.  States and their transitions are made only when a
text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.common import read, texts
from panelrank.llm.words import slices, text_bytes
from panelrank.session import ship_package

#: Split pattern that the rank files are made for; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of a piece up to which it takes its steps together with others.
LONG_PIECE = 64
#: Bytes of text that are encoded together; a longer text is a batch of its own.
BATCH_BYTES = 1 << 21


def load_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Byte strings of a rank file (base64 string and rank per line), by rank."""
    rows = spark.read.text(path if "://" in path else f"file://{path}").collect()
    pairs = (r.value.split() for r in rows if r.value.strip())
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


@dataclass
class Ragged:
    """Sequences of different length in one array."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(parts: list, kind: type) -> Ragged:
        parts = [p if hasattr(p, "__len__") else list(p) for p in parts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return Ragged(np.fromiter(chain.from_iterable(parts), kind, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes)

    def take(self, which: np.ndarray) -> np.ndarray:
        """The values of the sequences ``which``, one after another."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.starts[which] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class MergeTransducer(dict):
    """Encodes single pieces of text; see the module text for the method.

    States are numbered; the mapping gives the state after ``state << 8 | byte``, made when first asked for.
    """

    def __init__(self, vocabulary: list[bytes], emit_every: int = 4096, most_states: int = 300_000):
        super().__init__()
        self.rank = {token: i for i, token in enumerate(vocabulary)}
        self.size = np.array([*map(len, vocabulary)], np.int64)
        self.longest = int(self.size.max())
        self.emit_every, self.most_states = max(emit_every, 2 * self.longest), most_states
        self._split_tokens(vocabulary)
        # The longest end of the input that begins some token bounds what later tokens can start in.
        self._begins = {token[:k] for token in vocabulary for k in range(len(token) + 1)}
        self._forget()

    def _forget(self) -> None:
        """Back to the start state alone."""
        self.clear()
        start = (b"", (-1,))
        self._states, self._numbers = [start], {start: 0}
        # Transitions once more, in order of their keys, with the last token before and after each: many words take a step at once.
        self._keys, self._targets, self._last = np.array([1 << 62]), np.array([0]), np.array([-1])

    def _split_tokens(self, vocabulary: list[bytes]) -> None:
        """The two tokens whose merge makes each longer token."""
        self.halves: list[tuple[int, int] | None] = [None] * len(vocabulary)
        self.merged: dict[tuple[int, int], int] = {}
        for i, token in enumerate(vocabulary):
            parts = self._merge(token, below=i)
            if len(parts) == 2:
                self.halves[i] = (parts[0], parts[1])
                self.merged[parts[0], parts[1]] = i

    def _merge(self, piece: bytes, below: int) -> list[int]:
        """Tokens left when only merges of a rank under ``below`` are made."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, k = min((self.rank.get(a + b, below), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.rank[p] for p in parts]

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' bytes gives these two tokens again.

        Undoes merges from the latest to the earliest on both sides of the
        boundary: the boundary holds unless two parts that meet there would have
        merged before the merges that formed them.
        """
        until = len(self.halves)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < until:
                return False
            halves_left, halves_right = self.halves[left], self.halves[right]
            if halves_left and (left > right or not halves_right):
                until, left = left, halves_left[1]
            elif halves_right:
                until, right = right + 1, halves_right[0]
            else:
                return True

    def __missing__(self, key: int) -> int:
        """The state after one more byte."""
        read, before = self._states[key >> 8]
        read += bytes([key & 255])
        while read not in self._begins:
            read, before = read[1:], before[1:]
        for k in range(len(read)):
            token = self.rank.get(read[k:])
            if token is not None and (before[k] < 0 or self._can_follow(before[k], token)):
                break
        # Only ends of prefixes where a longer token can begin make a difference from here on.
        reached = (read, (*[t if read[k:] in self._begins else 0 for k, t in enumerate(before)], token))
        number = self._numbers.setdefault(reached, len(self._states))
        if number == len(self._states):
            self._states.append(reached)
        self[key] = number
        return number

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length, emitted as soon as they are certain."""
        out: list[int] = []
        last = [-1]  # last token of every prefix since the latest emission
        state = 0
        for start in range(0, len(piece), self.emit_every):
            for byte in piece[start:start + self.emit_every]:
                state = self[state << 8 | byte]
                last.append(self._states[state][1][-1])
            if len(last) > self.emit_every:
                settled = self._settled(last)
                out += self._trace(last, settled)
                del last[:settled]
        return out + self._trace(last, len(last) - 1)

    def _step(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States and last tokens after many keys at once."""
        at = np.searchsorted(self._keys, keys)
        new = np.unique(keys[self._keys[at] != keys])
        if len(new):
            targets = [self[key] for key in new.tolist()]
            place = np.searchsorted(self._keys, new)
            self._keys, self._targets = np.insert(self._keys, place, new), np.insert(self._targets, place, targets)
            self._last = np.insert(self._last, place, [self._states[t][1][-1] for t in targets])
            at = np.searchsorted(self._keys, keys)
        return self._targets[at], self._last[at]

    def encode_many(self, pieces: pa.Array) -> Ragged:
        """Token ids of many pieces, which take each step together."""
        if len(self._states) > self.most_states:
            self._forget()
        data, at = text_bytes(pieces)
        start, size = at[:-1], np.diff(at)
        long = np.flatnonzero(size > LONG_PIECE)
        single = {int(k): self.encode(data[start[k]:at[k + 1]].tobytes()) for k in long}
        order = np.argsort(-size, kind="stable")[len(long):]
        ends = np.searchsorted(-size[order], -np.arange(LONG_PIECE), "left")  # how many are longer than each length
        last, state = np.empty(len(data), np.int64), np.zeros(len(pieces), np.int64)
        for k, many in enumerate(ends):
            if not many:
                break
            now = order[:many]
            state[now], last[start[now] + k] = self._step(state[now] << 8 | data[start[now] + k])
        # From the end back: each token ends where the one after it starts.
        left = size.copy()
        left[long] = 0
        which, tokens = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        open_ = np.flatnonzero(left)
        while len(open_):
            token = last[start[open_] + left[open_] - 1]
            which.append(open_)
            tokens.append(token)
            left[open_] -= self.size[token]
            open_ = open_[left[open_] > 0]
        which, tokens = np.concatenate(which)[::-1], np.concatenate(tokens)[::-1]
        tokens = tokens[np.argsort(which, kind="stable")]
        sizes = np.bincount(which, minlength=len(pieces))
        found = Ragged(tokens, np.cumsum(sizes) - sizes, sizes)
        if single:
            extra = Ragged.of([*single.values()], np.int64)
            found.starts[long], found.sizes[long] = extra.starts + len(tokens), extra.sizes
            found.values = np.concatenate((tokens, extra.values))
        return found

    def _settled(self, last: list[int]) -> int:
        """The furthest boundary that every way to go on passes through."""
        live = set(range(len(last) - self.longest, len(last)))
        while len(live) > 1:
            end = max(live)
            live.remove(end)
            live.add(end - int(self.size[last[end]]))
        return live.pop()

    def _trace(self, last: list[int], end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(last[end])
            end -= int(self.size[last[end]])
        return tokens[::-1]


class Encoder:
    """Whole texts to token ids."""

    #: A space in the middle or at the end of a run of white space; elsewhere a text can be cut before any space.
    _inner_space = re.compile(r"(?<=\s) (?=\s|\Z)")

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        self.transducer = MergeTransducer(vocabulary)
        self.pieces = regex.compile(pattern).findall
        self.cut_at_spaces = pattern == SPLIT_PATTERN

    def encode(self, text: str) -> list[int]:
        return self.encode_batch(pa.array([text], pa.string())).values.to_pylist()

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of many texts (no nulls).

        Texts are cut before spaces where the pattern allows it, and each distinct part is split and encoded once.
        """
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        whole = np.array([not self.cut_at_spaces or self._inner_space.search(t) is not None for t in texts.to_pylist()])
        words = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        words = words.flatten()
        later = words.dictionary_encode()
        opening = pc.if_else(pa.array(whole), texts, words.take(pa.array(first)))
        # Parts are all distinct words with a space before them, then what each text opens with: its first word, or all of it.
        parts = pa.concat_arrays([pc.binary_join_element_wise(" ", later.dictionary, ""), opening])
        part_of = later.indices.to_numpy().astype(np.int64)
        part_of[first] = len(later.dictionary) + np.arange(len(texts))
        ids = self._encode_parts(parts, pc.utf8_is_alpha(pa.concat_arrays([later.dictionary, opening])))
        sizes = np.add.reduceat(ids.sizes[part_of], first)
        return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), ids.take(part_of).astype(np.int32))

    def _encode_parts(self, parts: pa.Array, letters: pa.Array) -> Ragged:
        """Token ids of each part; those of ``letters`` alone are one piece, with or without a space before them."""
        mixed = list(map(self.pieces, parts.filter(pc.invert(letters)).to_pylist()))
        if not self.cut_at_spaces:
            letters = pa.array(np.zeros(len(parts), bool))
            mixed = list(map(self.pieces, parts.to_pylist()))
        plain = parts.filter(letters)
        pieces = pa.concat_arrays([plain, pa.array(chain.from_iterable(mixed), pa.string())]).dictionary_encode()
        is_plain = letters.to_numpy(zero_copy_only=False)
        sizes = np.ones(len(parts), np.int64)
        sizes[~is_plain] = [*map(len, mixed)]
        starts = np.empty(len(parts), np.int64)
        starts[is_plain] = np.arange(len(plain))
        starts[~is_plain] = len(plain) + np.cumsum(sizes[~is_plain]) - sizes[~is_plain]
        which = Ragged(pieces.indices.to_numpy().astype(np.int64), starts, sizes).take(np.arange(len(parts)))
        ids = self.transducer.encode_many(pieces.dictionary)
        many = np.concatenate(([0], np.cumsum(ids.sizes[which])))
        ends = np.cumsum(sizes)
        return Ragged(ids.take(which), many[ends - sizes], many[ends] - many[ends - sizes])


@dataclass
class SharedEncoder:
    """Broadcast to the tasks of a job: each process makes the encoder once and keeps the states that its tasks made.

    A process drops it with the broadcast, so that later jobs have its memory.
    """

    vocabulary: list[bytes]
    pattern: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.vocabulary, self.pattern)


def decode_stream(vocabulary: Ragged, ids: Iterable[np.ndarray]) -> Iterator[str]:
    """Text of token ids that arrive block by block; ``vocabulary`` has the bytes of each token.

    A character whose bytes are spread over tokens, or over blocks, comes out
    once its last byte is there; bytes that are no UTF-8 become U+FFFD.
    """
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield utf8.decode(vocabulary.take(block).tobytes())
    yield utf8.decode(b"", final=True)


def encode_documents(docs: DataFrame, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``token_ids`` of every document.

    Null and empty texts have no tokens.  Repeated rows are encoded as often as
    they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(SharedEncoder(vocabulary, pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        gc.disable()  # it would walk through all states again and again, and nothing here needs it
        try:
            for whole in batches:
                for start, end in slices(whole.column("text"), BATCH_BYTES):
                    batch = whole.slice(start, end - start)
                    yield pa.RecordBatch.from_arrays([*batch.columns, encoder.encode_batch(batch.column("text"))],
                                                     names=["doc_id", "text", "token_ids"])
        finally:
            gc.enable()

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, text string, token_ids array<int>")


def decode_documents(tokens: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``token_ids`` and the text ``decoded`` from the ids alone; null ids give an empty text."""
    spark = tokens.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    step = 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Ragged.of(shared.value, np.uint8)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                decoded = []
                for ids in batch.column("token_ids"):
                    ids = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                    decoded.append("".join(decode_stream(vocabulary, (ids[k:k + step] for k in range(0, len(ids), step)))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())],
                                                 names=["doc_id", "token_ids", "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string")


def bpe_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    import os

    vocabulary = load_ranks(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_documents(encode_documents(read(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
