"""Token jobs against the public libraries, on texts made up for the tests."""

import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shelfprice.llm.byte_bpe import SegmentTreeBpe, decode_ids, encode_texts, read_file
from shelfprice.llm.packing import Plan, pack_documents
from shelfprice.llm.token_counts import count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "re", "ll", "L", " ", "  ", "\n", " ", "é", "é", "中", "12", ".", "!!", "🎉", "Σ", "the", "<|endoftext|>"]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rnd = random.Random(2)
    rows = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 40))) for _ in range(500)]
    rows += [None, "", "ab" * 3000, "the cat sat. " * 2000, "same", "same"]
    return rows, spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    rows, table = texts
    import base64

    lines = (line.split() for line in read_file(_file("byte_bpe_50k.tiktoken")).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(table, _file("byte_bpe_50k.tiktoken"))
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {
        i: library.encode_ordinary(text or "") for i, text in enumerate(rows)
    }
    decoded = decode_ids(encoded, _file("byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {i: text or "" for i, text in enumerate(rows)}


def test_long_pieces_merge_alike_and_in_seconds():
    encoder = SegmentTreeBpe(read_file(_file("byte_bpe_50k.tiktoken")))
    draw = random.Random(6)
    long = ["".join(draw.choices("abcdeinrst", k=3000)), "a" * 5000, "é" * 2500]
    ids, sizes = encoder.encode(long)
    together = [encoder._merge([text.encode()], 8192) for text in long]
    assert ids.tolist() == [i for found, _ in together for i in found.tolist()] and sizes.tolist() == [n[0] for _, n in together]
    started = time.monotonic()
    assert encoder.encode(["x" * 1_000_000])[1].sum() < 1_000_000
    assert time.monotonic() - started < 60


def test_counts_equal_the_library(texts):
    rows, table = texts
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table, _file("word_bpe_49k.json")).collect()}
    assert found == {
        i: (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
        for i, text in enumerate(rows)
    }


def test_packed_pieces_restore_every_document(texts):
    rows, table = texts
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    found = pack_documents(table, _file("byte_bpe_50k.json"), capacity=64).collect()
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    by_piece = {(r.doc_id, r.piece): r for r in found}
    assert len(by_piece) == len(found)
    for i, text in enumerate(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = piece = 0
        while at < len(ids):
            r = by_piece.pop((i, piece))
            assert r.start == at and (piece == 0 or r.length == 64)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at, piece = at + r.length, piece + 1
    assert not by_piece


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_all_pieces_in_almost_the_fewest_sequences(seed):
    lengths = np.random.default_rng(seed).integers(1, 2049, 5000)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    plan = Plan(counts, 2048)
    used = np.zeros(plan.sequences, np.int64)
    placed = dict.fromkeys(counts, 0)
    for length, first, end, sequence in plan.runs:
        assert first == placed[length]
        placed[length] = end
        used[sequence : sequence + end - first] += length
    assert placed == counts and used.max() <= 2048
    assert plan.sequences <= 1.01 * lengths.sum() / 2048 + 1


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(empty, _file("byte_bpe_50k.tiktoken")).count() == 0
    assert count_tokens(empty, _file("word_bpe_49k.json")).count() == 0
    assert pack_documents(empty, _file("byte_bpe_50k.json")).count() == 0
