"""Byte-level byte-pair encoding of whole texts, and decoding.

Each distinct piece of text is merged on a segment tree over its byte positions.
A leaf holds the rank of the pair that begins at its position, every inner node
the smallest rank below it, leftmost on ties, so the root names the next merge.
A merge changes three leaves (the merged pair and its live neighbours), each with
a path of logarithmic length.  The trees of many pieces are rows of one array and
take their merges at the same time.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.pieces import PieceIds, spread
from shelfprice.llm.words import text_slices
from shelfprice.session import ship_package

_NONE = -1
_DONE = np.iinfo(np.int64).max
#: Array cells that the trees of one block of pieces may take.
_BLOCK_CELLS = 1 << 16
#: Longer pieces get a tree of plain numbers, as there are too few to merge side by side.
_LONGEST_TOGETHER = 2048


class SegmentTreeBpe:
    """Encoder for a vocabulary of ranks, in the text format of ``.tiktoken`` files."""

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_ids = np.array([self._ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self._ranks.items():
            for cut in range(1, len(token)):
                left, right = self._ranks.get(token[:cut]), self._ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._rank_of = pairs
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array and the number of ids of each piece."""
        pieces = [t.encode("utf-8", "surrogatepass") for t in texts]
        ranks = np.array([self._ranks.get(p, _NONE) for p in pieces], np.int64)
        lengths = np.array([len(p) for p in pieces])
        whole = np.flatnonzero(ranks != _NONE)
        rows, ids, sizes = [whole], [ranks[whole].astype(np.int32)], [np.ones(len(whole), np.int64)]
        low = 1
        while low < lengths.max():
            # Pieces of more than `low` bytes and at most twice as many.
            group = np.flatnonzero((ranks == _NONE) & (lengths > low) & (lengths <= 2 * low))
            low *= 2
            step = max(1, _BLOCK_CELLS // low)
            for k in range(0, len(group), step):
                block = group[k : k + step]
                merge = self._merge if low <= _LONGEST_TOGETHER else self._merge_singly
                found, counts = merge([pieces[i] for i in block.tolist()], low)
                rows, ids, sizes = [*rows, block], [*ids, found], [*sizes, counts]
        order = np.argsort(np.concatenate(rows))
        counts = np.concatenate(sizes)
        return spread(np.concatenate(ids), (np.cumsum(counts) - counts)[order], counts[order]), counts[order]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; ``_DONE`` where a side is missing or nothing merges."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], _DONE)

    def _merge(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and ids per piece, of pieces of at most ``size`` bytes, a power of two."""
        lengths = np.array([len(p) for p in pieces])
        # One more column stands for "no neighbour" on either side.
        tokens = np.full((len(pieces), size + 1), _NONE, np.int64)
        tokens[:, :size][np.arange(size) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        right = np.tile(np.arange(1, size + 2), (len(pieces), 1))
        left = np.tile(np.arange(-1, size), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * size), _DONE, np.int64)
        tree[:, size:] = self._leaf(self._rank(tokens[:, :-1], tokens[:, 1:]), np.arange(size), size)
        for level in (size >> k for k in range(1, size.bit_length())):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        rows = np.flatnonzero(tree[:, 1] < _DONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], size)
            gone = right[rows, at]
            following = np.minimum(right[rows, gone], size)
            previous = left[rows, at]
            tokens[rows, at], tokens[rows, gone] = rank, _NONE
            right[rows, at], left[rows, following] = following, at
            self._set(tree, rows, gone, np.full(len(rows), _DONE), size)
            self._set(tree, rows, at, self._leaf(self._rank(rank, tokens[rows, following]), at, size), size)
            has = previous >= 0
            rows_before, before = rows[has], previous[has]
            ranks = self._rank(tokens[rows_before, before], rank[has])
            self._set(tree, rows_before, before, self._leaf(ranks, before, size), size)
            rows = rows[tree[rows, 1] < _DONE]
        left_over = tokens != _NONE
        return tokens[left_over].astype(np.int32), left_over.sum(axis=1)

    def _merge_singly(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``_merge``, one piece after the other."""
        found = [self._merge_one(piece, size) for piece in pieces]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

    def _merge_one(self, piece: bytes, size: int) -> list[int]:
        end, done = len(piece), int(_DONE)
        # The token at ``end`` stands for "no neighbour"; no pair holds it.
        tokens = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), 1 << 31]
        right, left = list(range(1, end + 2)), list(range(-1, end))
        rank_of = self._rank_of

        def leaf(at: int) -> int:
            rank = rank_of.get(tokens[at] << 32 | tokens[right[at]])
            return done if rank is None else rank * size + at

        tree = [done] * size + [leaf(at) for at in range(end)] + [done] * (size - end)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = at + size
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < done:
            rank, at = divmod(tree[1], size)
            gone = right[at]
            following = right[gone]
            tokens[at], tokens[gone], right[at] = rank, _NONE, following
            if following < end:
                left[following] = at
            put(gone, done)
            put(at, leaf(at))
            if left[at] >= 0:
                put(left[at], leaf(left[at]))
        return [token for token in tokens[:end] if token != _NONE]

    @staticmethod
    def _leaf(rank: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Orders by rank, then by position."""
        return np.where(rank < _DONE, np.minimum(rank, _DONE // size - 1) * size + at, _DONE)

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, size: int) -> None:
        node = at + size
        tree[rows, node] = value
        while size > 1:
            size, node = size >> 1, node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


@functools.lru_cache(maxsize=2)
def _piece_ids(vocabulary: bytes) -> PieceIds:
    """One encoder per worker process and vocabulary, kept between tasks."""
    return PieceIds(SegmentTreeBpe(vocabulary).encode)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(texts: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """``texts`` with ``token_ids array<int>`` in place of the text column.

    ``ranks_file`` is a vocabulary of ranks (``.tiktoken``) on the machine that
    starts the job; special tokens are not recognised.  A null or empty text has
    no ids.  All other columns and repeated rows stay.
    """
    ship_package(texts.sparkSession)
    vocabulary = texts.sparkSession.sparkContext.broadcast(read_file(ranks_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _piece_ids(vocabulary.value)
        for batch in batches:
            column = batch.column(text_col)
            for low, high, _, _ in text_slices(column):
                ids, sizes = encoder.ids([t or "" for t in column[low:high].to_pylist()])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                yield _replaced(batch.slice(low, high - low), text_col, "token_ids", lists)

    return _mapped(texts, text_col, "token_ids array<int>", convert)


def decode_ids(tokens: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded binary`` in place of the ids: the bytes they stand for.

    Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    ship_package(tokens.sparkSession)
    vocabulary = tokens.sparkSession.sparkContext.broadcast(read_file(ranks_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.split() for line in vocabulary.value.splitlines() if line)
        token = {int(rank): base64.b64decode(value) for value, rank in lines}
        sizes = np.array([len(token.get(i, b"")) for i in range(max(token) + 1)])
        data = np.frombuffer(b"".join(token[i] for i in sorted(token)), np.uint8)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            column = batch.column(ids_col)
            for row in range(0, len(column), 256):
                part = column[row : row + 256]
                ids = part.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in part])])
                joined = spread(data, starts[ids], sizes[ids])
                offsets = np.concatenate([[0], np.cumsum(sizes[ids])])[ends].astype(np.int32)
                texts = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(joined.tobytes())]
                )
                yield _replaced(batch.slice(row, len(part)), ids_col, "decoded", texts)

    return _mapped(tokens, ids_col, "decoded binary", convert)


def _mapped(df: DataFrame, old: str, new: str, convert) -> DataFrame:
    """``df`` with column ``old`` turned into ``new``, the last column."""
    kept = df.drop(old).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [new])
    return df.select(*[F.col(f"`{f.name}`") for f in kept], old).mapInArrow(convert, schema)


def _replaced(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    names = [name for name in batch.schema.names if name != old]
    return pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), values], [*names, new])


def document_token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, ids and decoded text (as digests) of every document."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    numbers = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    encoded = encode_texts(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), "token_ids"
    )
    return decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
