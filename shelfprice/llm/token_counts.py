"""Token counts of whole texts under a byte-pair vocabulary with word ends.

Only counts are made, no ids: the symbols of a word lie in a linked list, a heap
holds its adjacent pairs by merge rank, and the lowest pair is merged until none
is left.  A word has as many tokens as it had bytes, less its merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.byte_bpe import read_file
from shelfprice.llm.pieces import bare_pieces, distinct, joined
from shelfprice.llm.words import text_slices
from shelfprice.session import ship_package

#: Distinct words remembered by a worker; beyond it all are forgotten.
_KNOWN_WORDS = 700_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordTokenCounter:
    """Counts tokens as the tokenizer of a ``tokenizers`` file would give them.

    It supports lower-casing vocabularies with a word-end suffix, whose special
    tokens are found in the text as it is and count one each.
    """

    def __init__(self, tokenizer_json: bytes):
        settings = json.loads(tokenizer_json)
        self._merges = {tuple(pair): rank for rank, pair in enumerate(settings["model"]["merges"])}
        self._word_end = settings["model"]["end_of_word_suffix"]
        self._symbols = _byte_symbols()
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)))
        self._known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word."""
        symbols = [self._symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self._word_end
        size, merges, rank = len(symbols), 0, self._merges.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i) for i in range(size - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            lowest, i = heapq.heappop(heap)
            right = after[i]
            # A pair of which a side has changed since is no longer there.
            if symbols[i] is None or right == size or rank((symbols[i], symbols[right])) != lowest:
                continue
            merges += 1
            symbols[i] += symbols[right]
            symbols[right] = None
            after[i] = following = after[right]
            if following < size:
                before[following] = i
                if (r := rank((symbols[i], symbols[following]))) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := rank((symbols[before[i]], symbols[i]))) is not None:
                heapq.heappush(heap, (r, before[i]))
        return size - merges

    def texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self._known) > _KNOWN_WORDS:
            self._known.clear()
        special = np.zeros(len(texts), np.int64)
        plain, owner = [], []
        for i, text in enumerate(texts):
            parts = self._special.split(text) if "<|" in text else [text]
            special[i] = len(parts) - 1
            # Characters are lowered one by one, so a final sigma has no form of its own.
            plain += [unicodedata.normalize("NFC", part).replace("Σ", "σ").lower() for part in parts]
            owner += [i] * len(parts)
        text, codes, first = joined(plain)
        starts, ends = bare_pieces(codes, first)
        stops = np.append(starts[1:], len(codes))
        # White space after a word is not part of its key.
        masked = codes.copy()
        gap = np.zeros(len(codes) + 1, np.int64)
        np.add.at(gap, ends, 1)
        np.add.at(gap, stops, -1)
        masked[np.cumsum(gap[:-1]) > 0] = np.uint32(0xFFFFFFFF)
        one, place = distinct(masked, starts)
        words = [text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        counts = np.array([self._count(word) for word in words], np.int64)[place]
        sums = np.concatenate([[0], np.cumsum(counts)])
        np.add.at(special, owner, np.diff(sums[np.searchsorted(starts, first)]))
        return special

    def _count(self, word: str) -> int:
        count = self._known.get(word)
        if count is None:
            count = self._known[word] = self.word(word)
        return count


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: bytes) -> WordTokenCounter:
    """One counter per worker process and vocabulary, kept between tasks."""
    return WordTokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    A null or empty text has no bytes and no tokens.  Repeated rows stay, other
    columns are ignored.  ``tokenizer_file`` lies on the machine that starts the job.
    """
    ship_package(docs.sparkSession)
    settings = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(settings.value)
        for batch in batches:
            for low, high, _, offsets in text_slices(batch.column("text")):
                counts = counter.texts([t or "" for t in batch.column("text")[low:high].to_pylist()])
                columns = [batch.column("id")[low:high], pa.array(np.diff(offsets)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
