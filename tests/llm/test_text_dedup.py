"""Deduplication and quality jobs against plain Python, on texts made up for the tests."""

import collections
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import shingle_join
from shelfprice.llm.line_dedup import without_widespread_lines
from shelfprice.llm.phrase_dedup import without_repeated_passages
from shelfprice.llm.quality import COUNTS, judged, text_counts
from shelfprice.llm.shingle_join import _BITMAP, _with_leads, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shingle string, length long"


def _documents(seed: int) -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(400)]
    shared = rnd.choices(vocabulary, k=70)
    texts = [rnd.choices(vocabulary, k=rnd.choice([1, 2, 5, 60, 150])) for _ in range(60)]
    for words in rnd.sample(texts, 20):
        near = list(words)
        for _ in range(rnd.randint(0, 4)):
            near[rnd.randrange(len(near))] = rnd.choice(vocabulary)
        texts.append(near)
    texts += [rnd.choices(vocabulary, k=30) + shared[i % 9 :] + rnd.choices(vocabulary, k=9) for i in range(12)]
    rows = [" ".join(words).replace(" a", "\n a") for words in texts]
    rows += [None, "", " \t\n ", "A b", "a B", "x" * 5000, "same same " * 300]
    rnd.shuffle(rows)
    return [(i, text, "en", f"s{i % 12}", "clash", i) for i, text in enumerate(rows)]


def _components(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    sets = {}
    for row in rows:
        words = WORD.findall((row[1] or "").translate(fold))
        sets[row[0]] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {doc: (len(found), find(doc)) for doc, found in sets.items()}


@pytest.mark.parametrize("size, percent", [(5, 80), (4, 85), (2, 50)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent):
    rows = _documents(size)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(rows, size, percent)
    assert len(found) == len(rows)


def test_near_copies_that_no_lead_has_linked_are_not_all_compared(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    rows = [(n, " ".join([*base[: 5 * n], f"own{n}", *base[5 * n + 1 :]])) for n in range(40)]
    compared, linked = [], shingle_join._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(shingle_join, "_linked", counted)
    monkeypatch.setattr(shingle_join, "_with_leads", lambda met, *_: met.sparkSession.createDataFrame([], "src long, dst long"))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 40
    assert sum(compared) < 100  # of 780 pairs


def test_two_groups_that_meet_are_compared_once(spark):
    zero = F.lit(0).cast("long")
    met = spark.range(40).select(
        F.col("id").alias("set_key"),
        (F.col("id") % 2).alias("component"),
        F.lit(7).alias("shingle"),
        F.lit(100).cast("long").alias("n_shingles"),
        *[zero.alias(c) for c in ["ahead", *_BITMAP]],
    )
    pairs = _with_leads(met, [F.col("set_key"), -F.col("set_key")], 85).collect()
    assert len(pairs) == 1
    assert (pairs[0].src + pairs[0].dst) % 2 == 1


def test_repeated_passages_match_plain_search(spark):
    rows, passage = _documents(3), 20
    words = {row[0]: WORD.findall(row[1] or "") for row in rows}
    first: dict[tuple, int] = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - passage + 1):
            first.setdefault(tuple(words[doc][i : i + passage]), doc)
    found = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(rows, SCHEMA), passage).collect()}
    removed = 0
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - passage + 1):
            if first[tuple(own[i : i + passage])] < doc:
                gone.update(range(i, i + passage))
        assert WORD.findall(found[doc].text) == [w for i, w in enumerate(own) if i not in gone]
        assert (found[doc].n_words, found[doc].n_removed, found[doc].shingle) == (len(own), len(gone), "clash")
        removed += len(gone)
    assert removed > 500


def test_widespread_lines_stay_once(spark):
    rows = [(i, f"own {i}\n shared by all \n\nshared by {i % 2}", "en", f"s{i}", None, None) for i in range(18)]
    rows += [(18, None, None, None, None, None), (None, "shared by all", "en", "s1", None, None)]
    found = {r.doc_id: r for r in without_widespread_lines(spark.createDataFrame(rows, SCHEMA), min_sites=10).collect()}
    assert found[0].text == rows[0][1] and found[0].n_removed == 0
    # The other line is on nine sites each, one fewer than it takes.
    assert found[5].text == "own 5\n\nshared by 1" and (found[5].n_lines, found[5].n_removed) == (4, 1)
    assert found[18].text is None and found[None].text == "shared by all"


def test_text_counts_match_plain_counts(spark):
    rows = _documents(5)
    for found in text_counts(spark.createDataFrame(rows, SCHEMA)).collect():
        text = rows[found.doc_id][1] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [found[c] for c in COUNTS] == want


def test_quality_rejects_junk_and_keeps_prose(spark):
    rnd = random.Random(8)
    words = ["".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9))) for _ in range(500)]
    prose = [" ".join(rnd.choices(words, k=rnd.randint(60, 400))) for _ in range(300)]
    junk = [" ".join(w + "###" for w in rnd.choices(words, k=100)) for _ in range(30)]
    rows = [(i, text, None, "one", None, None) for i, text in enumerate(prose + junk + ["too short", None])]
    kept = {r.doc_id for r in judged(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(300))


def test_quality_keeps_a_small_source_with_its_own_style(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9))) for _ in range(500)]

    def text(symbols: float) -> str:
        return " ".join(w + "|" * (rnd.random() < symbols) for w in rnd.choices(words, k=rnd.randint(100, 300)))

    rows = [(i, text(0), "en", f"prose {i % 6}", None, None) for i in range(360)]
    rows += [(i, text(0.25), "en", "tables", None, None) for i in range(360, 420)]
    # Junk in either kind of source, and alone in a source that is too small to have a style.
    junk = " ".join(w + "###" for w in rnd.choices(words, k=100))
    rows += [(420 + i, junk, "en", source, None, None) for i, source in enumerate(["prose 1", "tables", "alone"])]
    kept = {r.doc_id for r in judged(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(420))


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (near_duplicate_groups, without_repeated_passages, without_widespread_lines, judged):
        assert job(empty).count() == 0


def test_long_runs_of_blanks_end_in_seconds(spark):
    rows = [(i, f"s{i}", "x" + " " * 1_000_000 + "y\n \t same \r\n") for i in range(12)]
    found = without_widespread_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r.doc_id: r.n_removed for r in found.select("doc_id", "n_removed").collect()} == {0: 0} | {i: 2 for i in range(1, 12)}


def test_clashing_columns_pass_through(spark):
    text = " ".join(f"w{i}" for i in range(60)) + "\nfoot"
    names = ["_lang", "x0", "m0", "words", "line", "_doc", "_starts", "_shared", "row", "passage"]
    added = ["n_words", "n_removed", "n_lines", "kept", "distance"]
    columns = ", ".join(f"{name} string" for name in names + added)
    rows = [(i, text, "en", f"s{i}", *(names + added)) for i in range(12)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {columns}")
    for job in (judged, without_widespread_lines, without_repeated_passages):
        found = job(table)
        assert len(set(found.columns)) == len(found.columns)
        assert all([r[name] for name in names] == names for r in found.collect())
