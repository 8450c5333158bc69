"""Each stage of the pipeline on documents made up for the tests."""

import random
import string

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(12)
    words = ["".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9))) for _ in range(900)]
    return [" ".join(draw.choices(words, k=draw.randint(80, 300))) for _ in range(150)]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def ids(frame):
    return sorted(((r.doc_id if r.doc_id is not None else -1) for r in frame.collect()))


def test_quality_stage_drops_junk_and_keeps_rows_without_id(spark, prose):
    rows = [(i, text, "a") for i, text in enumerate(prose)] + [(None, prose[0] + " x", "a"), (None, "### " * 90, "a")]
    rows += [(3, prose[3], "a"), (500, "short", "a"), (501, None, "a")]
    kept = pipeline.quality_rules(spark, table(spark, rows), "")
    assert ids(kept) == sorted([*range(150), -1, 3]) and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_line_stage_drops_shared_lines(spark, prose):
    rows = [(i, f"{text}\nall rights reserved", f"site{i % 30}") for i, text in enumerate(prose)]
    found = {r.doc_id: r for r in pipeline.line_dedup(spark, table(spark, rows), "").collect()}
    assert len(found) == 150 and found[0].text == rows[0][1]
    assert all(found[i].text == prose[i] and found[i].n_chars == len(prose[i]) for i in range(1, 150))


def test_near_duplicate_stage_keeps_one_of_a_group(spark, prose):
    rows = [(i, text, "a") for i, text in enumerate(prose[:20])] + [(100 + i, prose[i] + " end", "b") for i in range(5)]
    rows += [(None, prose[7], "c"), (8, prose[8], "c")]
    assert ids(pipeline.near_duplicates(spark, table(spark, rows), "")) == sorted([*range(20), -1, 8])


def test_passage_stage_cuts_what_an_earlier_document_has(spark, prose):
    rows = [(0, prose[0], "a"), (1, prose[1] + " " + prose[0], "a"), (2, prose[0], "b"), (3, None, "b")]
    found = {r.doc_id: r.text for r in pipeline.substring_dedup(spark, table(spark, rows), "").collect()}
    assert found[0] == prose[0] and found[1].split() == prose[1].split() and 2 not in found


def test_packing_stage_places_every_document(spark, prose):
    rows = [(i, text, "a") for i, text in enumerate(prose[:30])] + [(40, None, "a")]
    found = pipeline.packing(spark, table(spark, rows), "").collect()
    assert {r.doc_id for r in found} == {*range(30), 40}


def test_stages_take_empty_tables(spark):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
