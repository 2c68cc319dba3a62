"""Byte-level BPE encoding and decoding with a public rank file.

Merging keeps one bucket of positions per merge rank.  A two-level bitmap of
the buckets in use gives the next rank by find-first-set, and entries made
stale by earlier merges are skipped, so a pre-token of n bytes takes about n
steps however long it is.  All new pre-tokens of a batch share one queue.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tickerlens.llm.tables import table
from tickerlens.llm.words import blocks

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How text is split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of the different words that a worker remembers before it starts afresh, and the longest word kept.
REMEMBERED_BYTES, LONGEST = 3 << 20, 40
#: Bytes of text encoded at once.
BLOCK_BYTES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Stands between pre-tokens; never part of UTF-8 text.
BARRIER = b"\xff"


class Merger:
    """Merges the bytes of many pre-tokens by rank, all in one queue."""

    def __init__(self, ranks: dict[bytes, int]):
        #: Tokens are their ranks; this one is no token, so no merge crosses it.
        self.none = max(ranks.values()) + 1
        self.single = np.array([ranks.get(bytes((b,)), self.none) for b in range(256)])
        self.single[BARRIER[0]] = self.none
        #: Rank of the token that two neighbouring ones make.
        self.joined: dict[int, int] = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.joined[left * self.none + right] = rank
        pairs = (self.single[:, None] * self.none + self.single).ravel().tolist()
        self.first = np.array([self.joined.get(pair, -1) for pair in pairs])
        self.first[self.single.repeat(256) == self.none] = -1
        self.first[np.tile(self.single, 256) == self.none] = -1

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as bytes of 32-bit integers.

        ``after`` and ``before`` link the places where parts start, and
        ``rank`` is that of a part and the next one together, or -1.
        """
        none, joined = self.none, self.joined.get
        text = np.frombuffer(BARRIER.join([b"", *pieces, b""]), np.uint8).astype(np.int64)
        token, after, before = self.single[text].tolist(), [*range(1, len(text) + 1)], [*range(-1, len(text) - 1)]
        first = self.first[text[:-1] * 256 + text[1:]]
        rank = [*first.tolist(), -1]
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        used, starts = np.unique(first[order], return_index=True)
        buckets = {low: places.tolist() for low, places in zip(used.tolist(), np.split(order, starts[1:]))}
        words: dict[int, int] = {}  # the bitmap of used buckets, 256 ranks to a word
        for low in buckets:
            words[low >> 8] = words.get(low >> 8, 0) | 1 << (low & 255)
        top = sum(1 << word for word in words)  # which words are not empty
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            bit = bits & -bits
            words[word] = bits ^ bit
            if bits == bit:
                top ^= 1 << word
            low = (word << 8) + bit.bit_length() - 1
            for at in sorted(buckets.pop(low)):  # equal ranks merge from the left
                if rank[at] != low:
                    continue  # an earlier merge took a part of this pair
                right = after[at]
                end = after[at] = after[right]
                before[end], token[at], rank[right], after[right] = at, low, -1, 0
                left = before[at]
                follows, leads = token[end], token[left]
                rank[at] = ahead = -1 if follows == none else joined(low * none + follows, -1)
                rank[left] = behind = -1 if leads == none else joined(leads * none + low, -1)
                for start, found in ((at, ahead), (left, behind)):
                    if found in buckets:
                        buckets[found].append(start)
                    elif found >= 0:
                        buckets[found] = [start]
                        words[found >> 8] = words.get(found >> 8, 0) | 1 << (found & 255)
                        top |= 1 << (found >> 8)
        left_over = np.array(after) > 0
        ids = np.array(token, np.int32)[left_over].tobytes()
        ends = 4 * np.cumsum(left_over)[text == BARRIER[0]]
        return [ids[start : end - 4] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


#: For each byte: 1 letter, 2 digit, 3 other visible ASCII character, 0 anything else.  An apostrophe can begin a
#: contraction, so it counts as anything else.
KINDS = np.array([(1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3) if 32 < b < 127 and b != 39 else 0 for b in range(256)])
#: White space beyond ASCII.
WHITE = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of all texts that can be encoded apart, and the number of parts before each text and after the last.

    A pre-token always begins where white space follows a visible character,
    at the last blank before one, and where a letter, a digit and another
    character meet.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    cut, first = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    first[bounds] = True
    if len(data) > 2:
        kind, visible = KINDS[data], (data > 32) & (data != 127)
        white = (data == 32) | (data >= 9) & (data <= 13)
        for lead in {w[0] for w in WHITE} & set(np.unique(data).tolist()):
            for at in np.flatnonzero(data == lead).tolist():
                for size in (2, 3):
                    if data[at : at + size].tobytes() in WHITE:
                        visible[at : at + size] = False
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        cut[1:-1] |= visible[:-1] & white[1:] | white[:-1] & (data[:-1] != 32) & visible[1:]
        cut[1:-2] |= white[:-2] & white[1:-1] & visible[2:] & ~first[2:-1]
    cut |= first
    cut[-1] = False
    starts = np.flatnonzero(cut).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, np.int32(len(data)))), pa.py_buffer(data)])
    return parts, np.searchsorted(starts, bounds)


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


class Tokenizer:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = dict(zip(ranks, (np.int32(rank).tobytes() for rank in ranks.values())))
        self.merger = Merger(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
        self.split = regex.compile(PATTERN)
        self.known: dict[bytes, bytes] = {}
        self.remembered = 0

    def _learn(self, parts: list[bytes]) -> None:
        """Put the ids of new parts into ``known``, as bytes of 32-bit integers."""
        pieces = [[p.encode() for p in self.split.findall(part.decode())] for part in parts]
        new = [*{p for ps in pieces for p in ps if p not in self.whole}]
        ids = dict(zip(new, self.merger.merge(new)))
        for part, ps in zip(parts, pieces):
            self.known[part] = b"".join([ids.get(p) or self.whole[p] for p in ps])

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of token ids for each text; parts met before are looked up."""
        parts, first = _units(texts.cast(pa.binary()).fill_null(b""))
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.remembered > REMEMBERED_BYTES:
            self.known, self.remembered = {}, 0
        new = [part for part in distinct if part not in self.known]
        self._learn(new)
        found = [self.known[part] for part in distinct]
        for part in new:
            if len(part) > LONGEST:
                del self.known[part]
            else:
                self.remembered += len(part)
        # The ids of the distinct parts stand one after another; each part of the texts copies its own.
        ids, sizes = np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[codes]))
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes])
        return _lists(pa.array(ids[places]), ends[first])

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; NULL lists give none."""
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        tokens = self.tokens.take(lists.flatten())
        starts = np.frombuffer(tokens.buffers()[1], np.int32) if len(tokens) else np.zeros(1, np.int32)
        ends = starts[np.append(0, np.cumsum(sizes, dtype=np.int64))]
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), tokens.buffers()[2] or pa.py_buffer(b"")])


@lru_cache(maxsize=1)
def _tokenizer(shared) -> Tokenizer:
    return Tokenizer(shared.value)


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text.

    ``folder`` holds the rank file and defaults to the environment variable
    TOKENIZER_DIR.  NULL and empty texts have no ids.  Existing columns of
    that name are replaced; all rows stay.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    docs = docs.drop("token_ids")
    at = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        for batch in batches:
            for block in blocks(batch.column(at), BLOCK_BYTES):
                part = batch.slice(block.start, block.stop - block.start)
                ids = tokenizer.encode(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*batch.schema.names, "token_ids"])

    return docs.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``token_ids`` stand for; NULL ids give no bytes."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    docs = docs.drop("decoded")
    at = docs.columns.index("token_ids")
    schema = StructType([*docs.schema.fields, StructField("decoded", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, tokenizer.decode(batch.column(at))], names=[*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, schema)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_texts(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
