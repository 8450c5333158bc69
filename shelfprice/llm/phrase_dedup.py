"""Removes passages that an earlier document has already.

A passage is a run of words, 50 by default, and every word of a passage that also
occurs in a document with a smaller id goes.  Three steps find them all:

1. Every passage contains a phrase that its words alone select (the one with the
   smallest key), so two documents with a common passage select a common phrase.  Phrases
   that only one document selects are dropped.
2. Words are written as letters (four bits of their key), so a phrase is 16 letters.  The
   recurring phrases of each shard of documents are compiled into an Aho-Corasick
   automaton, which locates all their occurrences in the shard's texts.  A shard has
   the phrases of its own documents, so automata do not grow with the corpus.
3. Only passages whose selected phrase was located are compared, by key, across all
   documents; so different words with one letter cost a comparison and change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import words
from shelfprice.llm.columns import carried
from shelfprice.session import drop_written, release_shuffles, ship_package, written_table

#: Words of a phrase.
PHRASE = 16

def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) of every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _selected(keys: np.ndarray, first: np.ndarray, passage: int) -> np.ndarray:
    """Starts of the phrases that some passage selects."""
    passages, _ = words.run_starts(first, passage)
    if not len(passages):
        return passages
    phrases = words.Runs(keys).keys(np.arange(len(keys) - PHRASE + 1), PHRASE)
    width = passage - PHRASE + 1
    smallest = np.zeros(len(phrases), np.uint64)
    smallest[passages] = _sliding(phrases, width, np.minimum)[passages]
    # A phrase is selected if it is the smallest of any passage that holds it.
    around = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), smallest]), width, np.maximum)
    return np.flatnonzero((around == phrases) & (around > 0))


def _letters(keys: np.ndarray) -> np.ndarray:
    """One of 16 letters for every word."""
    return (keys >> np.uint64(60)).astype(np.uint8)


#: Places of a phrase's letters in a 64-bit number.
_SHIFTS = np.arange(4 * (PHRASE - 1), -1, -4, dtype=np.uint64)


def _phrases(passage: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents and the phrases that they select."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for low, _, data, offsets in words.text_slices(batch.column("text")):
                found = words.split_words(data, offsets)
                keys = words.word_keys(found)
                starts = _selected(keys, found.first, passage)
                owner = np.searchsorted(found.first, starts, "right") - 1 + low
                letters = _letters(keys).astype(np.uint64)
                phrases = np.zeros(len(starts), np.uint64)
                for place, shift in enumerate(_SHIFTS):
                    phrases |= letters[starts + place] << shift
                # A phrase counts once a document.
                one = np.unique(np.stack([owner.astype(np.uint64), phrases]), axis=1)
                columns = [pa.array(ids[one[0].astype(np.int64)], pa.int64()), pa.array(one[1].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "phrase"])

    return convert


def _passages(passage: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents, starts and keys of the passages that select a recurring phrase."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for low, high, data, offsets in words.text_slices(batch.column("text")):
                recurring = np.unique(batch.column("phrases")[low:high].flatten().to_numpy().view(np.uint64))
                found = words.split_words(data, offsets)
                keys = words.word_keys(found)
                runs = words.Runs(keys)
                starts, _ = words.run_starts(found.first, passage)
                if not len(starts):
                    continue
                # What repeats elsewhere selects the same phrase there, so that one must recur.
                phrases, last = runs.keys(np.arange(len(keys) - PHRASE + 1), PHRASE), np.uint64(2**64 - 1)
                at = _occurrences(_letters(keys), recurring)
                located = np.full(len(phrases), last)
                located[at] = phrases[at]
                width = passage - PHRASE + 1
                starts = starts[(_sliding(phrases, width, np.minimum) == _sliding(located, width, np.minimum))[starts]]
                owner = np.searchsorted(found.first, starts, "right") - 1
                columns = [
                    pa.array(ids[owner + low], pa.int64()),
                    pa.array((starts - found.first[owner]).astype(np.int32)),
                    pa.array(runs.keys(starts, passage).view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "passage"])

    return convert


def _occurrences(letters: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Starts of all occurrences of the phrases, found by an automaton."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    spelled = (phrases[:, None] >> _SHIFTS & np.uint64(15)).astype(np.uint8).tobytes().decode("latin-1")
    for start in range(0, len(spelled), PHRASE):
        automaton.add_word(spelled[start : start + PHRASE])
    automaton.make_automaton()
    return np.array([end for end, _ in automaton.iter(letters.tobytes().decode("latin-1"))], np.int64) - PHRASE + 1


def _without(passage: int, names: list[str], text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the words of repeated passages out of texts."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in words.text_slices(batch.column(text_col)):
                part = batch.slice(low, high - low)
                found = words.split_words(data, offsets)
                lists = part.column("_starts")
                sizes = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
                starts = lists.flatten().to_numpy() + np.repeat(found.first[:-1], sizes)
                covered = np.zeros(len(found.starts) + 1, np.int64)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + passage, -1)
                gone = np.cumsum(covered)[:-1] > 0
                # A word goes with the white space behind it, up to the next word or the end.
                ends = np.append(found.starts[1:], len(data))
                last = found.first[1:][np.diff(found.first) > 0] - 1
                ends[last] = offsets[1:][np.diff(found.first) > 0]
                cut = np.zeros(len(data) + 1, np.int64)
                np.add.at(cut, found.starts[gone], 1)
                np.add.at(cut, ends[gone], -1)
                kept = np.cumsum(cut)[:-1] == 0
                stops = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
                texts = pa.Array.from_buffers(
                    pa.string(), high - low, [None, pa.py_buffer(stops.tobytes()), pa.py_buffer(data[kept].tobytes())]
                )
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
                columns = [part.column(name) for name in names]
                columns += [texts, pa.array(np.diff(found.first)), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, [*names, text_col, "n_words", "n_removed"])

    return convert


def without_repeated_passages(
    docs: DataFrame, passage: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` less all passages that also start in a document with a smaller id.

    Adds ``n_words`` (before) and ``n_removed``.  Words are separated by ASCII white space
    and compared as they are; passages are judged on the texts as given, and of those
    within one document none goes.  ``passage`` must exceed the length of a phrase.  A
    null text becomes an empty one, rows without an id keep their texts, rows that share an id
    count as one document for comparison, and all other columns stay.
    """
    if passage <= PHRASE:
        raise ValueError(f"passage must have more than {PHRASE} words")
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    selected = written_table(texts.where("doc IS NOT NULL").mapInArrow(_phrases(passage), "doc long, phrase long"), "phrases")
    recurring = (
        selected.groupBy("phrase").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high").select("phrase")
    )
    by_doc = selected.join(recurring, "phrase").groupBy("doc").agg(F.collect_list("phrase").alias("phrases"))
    passages = written_table(
        texts.join(by_doc, "doc").mapInArrow(_passages(passage), "doc long, start int, passage long"), "passages"
    )
    # The texts were shuffled to meet their phrases, and neither is needed again.
    drop_written(selected)
    release_shuffles(docs.sparkSession)
    earliest = passages.groupBy("passage").agg(F.min("doc").alias("earliest"))
    repeated = (
        passages.join(earliest, "passage")
        .where("earliest < doc")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("start").alias("_starts"))
    )
    # Stored, so that the passages' shuffle files are gone before the texts are shuffled again.
    repeated = written_table(repeated, "repeated")
    drop_written(passages)
    release_shuffles(docs.sparkSession)
    inside, back = carried(docs, [text_col, "n_words", "n_removed"])
    own = docs.select(*inside)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema)
    joined = docs.select(*inside, F.col(f"`{id_col}`").cast("long").alias("_id"), F.col(f"`{text_col}`").cast("string").alias("_text")).join(
        repeated, F.col("_id") == F.col("_doc"), "left"
    )
    cut = joined.select(*own.columns, "_text", "_starts").mapInArrow(
        _without(passage, own.columns, "_text"), f"{fields}, _text string, n_words long, n_removed long"
    )
    return cut.select(*back, F.col("_text").alias(text_col), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, those in repeated passages of 50 words, and the rest as a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.array_join(F.array_remove(F.split("text", r"[ \t-\r]+"), ""), " ")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
