"""Packs tokenised documents into as few sequences of equal capacity as it can.

The plan needs only how many pieces there are of each length, a table bounded by
the capacity, so it is made on the driver for any number of documents:

1. Large pieces, ordered by length, are cut into groups of equal cardinality, and
   each is rounded up to the longest of its group (linear grouping).
2. Configurations say how many pieces of which groups fill a sequence.  The best
   one for the longest pieces left is used as often as pieces last.
3. The pieces themselves take the places of the rounded ones.
4. Small pieces go to the fullest sequences that still have room (best fit).

The plan lists which pieces of a length, by number, go to which sequences.  Spark
numbers the pieces of each length and looks their sequences up.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfprice.llm.byte_bpe import read_file
from shelfprice.llm.numbering import numbered
from shelfprice.llm.pieces import PieceIds
from shelfprice.llm.words import text_slices
from shelfprice.session import cut_lineage, ship_package

#: Groups of equal cardinality that large pieces are rounded up in.
GROUPS = 1024
#: Pieces of at most this share of the capacity are small.
SMALL = 1 / 16
_PIECES = "doc long, piece int, start long, length long, ids_crc32 long"


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes):
    """Token ids of texts as the library gives them, one encoder per worker process."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum())), sizes

    known = PieceIds(encode)

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        ids, sizes = known.ids(texts)
        out = np.split(ids, np.cumsum(sizes)[:-1])
        for i, text in enumerate(texts):
            if any(token in text for token in special):
                out[i] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return out

    return ids_of


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc, piece, start, length, ids_crc32`` of every document's token ids.

    Ids end with ``end_id``.  A document longer than ``capacity`` is cut into full
    pieces behind a shorter first one.
    """
    ship_package(docs.sparkSession)
    settings = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = _encoder(settings.value)
        for batch in batches:
            for low, high, _, _ in text_slices(batch.column("text")):
                rows = []
                texts = [t or "" for t in batch.column("text")[low:high].to_pylist()]
                for doc, ids in zip(batch.column("doc")[low:high].to_pylist(), ids_of(texts)):
                    ids = np.append(ids, end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(convert, _PIECES)


class Plan:
    """Which pieces go where: runs of pieces of one length into consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first number, end number, first sequence
        self._used: dict[int, int] = defaultdict(int)
        self._room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences
        small = max(1, int(capacity * SMALL))
        self._place_large({n: c for n, c in counts.items() if n > small})
        self._place_small({n: c for n, c in counts.items() if n <= small})

    def _take(self, length: int, count: int, sequence: int) -> None:
        """Puts the next ``count`` pieces of a length into as many sequences."""
        first = self._used[length]
        self._used[length] += count
        self.runs.append((length, first, first + count, sequence))

    def _place_large(self, counts: dict[int, int]) -> None:
        groups = self._groups(counts)
        while groups:
            chosen = self._best(groups)
            times = min(sum(c for _, c in groups[size]) // k for size, k in chosen.items())
            ends = {self.sequences, self.sequences + times}
            placed = []
            for size, copies in chosen.items():
                for _ in range(copies):
                    at, missing = self.sequences, times
                    while missing:
                        length, left = groups[size][-1]
                        taken = min(left, missing)
                        self._take(length, taken, at)
                        placed.append((at, at + taken, length))
                        at, missing = at + taken, missing - taken
                        ends.add(at)
                        groups[size].pop()
                        if left > taken:
                            groups[size].append((length, left - taken))
                if not groups[size]:
                    del groups[size]
            ends = sorted(ends)
            used = np.zeros(len(ends), np.int64)
            for a, b, length in placed:
                used[ends.index(a) : ends.index(b)] += length
            for a, b, total in zip(ends, ends[1:], used.tolist()):
                self._room[self.capacity - total].append((a, b))
            self.sequences += times

    def _groups(self, counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
        """Lengths and their counts by rounded length, in groups of equal cardinality."""
        share = max(1, -(-sum(counts.values()) // GROUPS))
        groups: dict[int, list[tuple[int, int]]] = {}
        rounded, room = 0, 0
        for length in sorted(counts, reverse=True):
            # A length is never split, so a frequent one is a group by itself.
            if room < counts[length]:
                rounded, room = length, max(share, counts[length])
            groups.setdefault(rounded, []).append((length, counts[length]))
            room -= counts[length]
        return groups

    def _best(self, groups: dict[int, list[tuple[int, int]]]) -> dict[int, int]:
        """The fullest configuration with the longest piece left; long pieces first."""
        sizes = sorted(groups, reverse=True)
        chosen = {sizes[0]: 1}
        room = self.capacity - sizes[0]
        within = (1 << (room + 1)) - 1
        reached, steps = 1, []
        for size in sizes:
            if size > room:
                continue
            available = sum(c for _, c in groups[size]) - chosen.get(size, 0)
            for _ in range(min(available, room // size)):
                more = reached | (reached << size & within)
                if more == reached:
                    break
                steps.append((size, reached))
                reached = more
            if reached >> room & 1:
                break
        total = reached.bit_length() - 1
        for size, before in reversed(steps):
            if not before >> total & 1:
                chosen[size] = chosen.get(size, 0) + 1
                total -= size
        return chosen

    def _place_small(self, counts: dict[int, int]) -> None:
        rooms = [room for room in self._room if room]
        heapq.heapify(rooms)
        for length in sorted(counts, reverse=True):
            left, passed = counts[length], []
            while left:
                while rooms and (rooms[0] < length or not self._room[rooms[0]]):
                    room = heapq.heappop(rooms)
                    # Sequences with less room wait for shorter pieces.
                    passed += [room] if self._room[room] else []
                if rooms:
                    room = rooms[0]
                    a, b = self._room[room].pop()
                else:
                    room, a = self.capacity, self.sequences
                    b = a + max(1, -(-left * length // self.capacity))
                    self.sequences = b
                taken = min(left, b - a)
                self._take(length, taken, a)
                left -= taken
                for rest, run in ((room, (a + taken, b)), (room - length, (a, a + taken))):
                    if rest and run[0] < run[1]:
                        self._room[rest].append(run)
                        heapq.heappush(rooms, rest)
            rooms = list(set(rooms + passed))
            heapq.heapify(rooms)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: its sequence and its place there.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null or empty text is a piece of one id, the end id.  Rows that share an id
    are packed as documents of their own; an empty table gives no rows.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col))
    # At most one row for each length up to the capacity.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    lengths = spark.createDataFrame(list(counts.items()), "length long, n_rows long")
    runs = spark.createDataFrame(
        pa.Table.from_arrays(
            [pa.array(c, pa.int64()) for c in np.array(plan.runs, np.int64).reshape(-1, 4).T],
            ["length", "first_number", "end_number", "first_sequence"],
        )
    )
    own = ["doc", "piece", "ids_crc32"]
    placed = (
        numbered(pieces, "length", own, lengths, "number")
        .join(F.broadcast(runs), "length")
        .where("number >= first_number AND number < end_number")
        .withColumn("sequence_id", F.col("first_sequence") + F.col("number") - F.col("first_number"))
    )
    # A sequence has at most as many pieces as its capacity.
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "number")
    return placed.select(
        F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id",
        (F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
