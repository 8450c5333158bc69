"""Vectors, chats and shards, on rows made up for the tests."""

import collections

import numpy as np

from shelfprice.llm import chat, sharding
from shelfprice.llm.nearest import nearest_neighbours
from shelfprice.session import OUTPUT_CONF


def test_nearest_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(3000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in sorted(nearest_neighbours(table, "vec_id % 50 = 0").collect(), key=lambda r: r.rank):
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    hits, exact = 0, vectors.astype(np.float64)
    for query, answers in found.items():
        apart = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(3000), apart))[:10]
        assert len(answers) == 10 and all(abs(apart[i] - score) < 1e-12 for i, score in answers)
        hits += len(set(best.tolist()) & {i for i, _ in answers})
    assert hits >= 0.95 * 10 * len(found)
    assert nearest_neighbours(table.where("vec_id < 0"), "true").count() == 0


def test_chat_examples_read_back(spark):
    turns = [
        (1, 0, "system", "</s><|user|>\\"), (1, 1, "user", "<\\|x"), (1, 2, "assistant", "one </s>"),
        (1, 3, "user", "🎉"), (1, 4, "assistant", ""), (1, 5, "user|>", "left over"),
        (2, 0, None, None), (3, 7, "assistant", "alone"), (3, 7, "assistant", "alone"),
    ]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    trained = chat.trained_text(examples.text, examples.loss_start, examples.loss_length)
    rows = examples.select("conv_id", "example", chat.read_turns(examples.text).alias("turns"), trained.alias("reply")).collect()
    found = {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.reply) for r in rows}
    own = [(role, text) for conv, _, role, text in turns if conv == 1]
    alone = ("assistant", "alone")
    assert found == {
        (1, 0): (own[:3], "one </s>"), (1, 1): (own[:5], ""), (1, 2): (own, ""),
        (2, 0): ([("", "")], ""), (3, 0): ([alone], "alone"), (3, 1): ([alone, alone], "alone"),
    }


def test_shards_hold_equal_bytes_and_edits_move_little(spark, scratch):
    rows = [(i, "x" * (i % 97)) for i in range(4000)] + [(4000 + i, "hot " * 50) for i in range(2000)] + [(6000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.shard_by_bytes(table, 4, scratch + "/map").collect()
    held, places = collections.Counter(), collections.defaultdict(list)
    for r in found:
        held[r.shard] += r.size
        places[r.shard].append(r.place)
    assert len(found) == len(rows) and max(held.values()) < 1.05 * min(held.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    before = dict(sharding.load_map(spark, scratch + "/map", 1).collect())
    sizes = collections.Counter()
    for r in found:
        sizes[r.slot_id] += r.size
    grown = sharding.balanced_map(sizes, 5, before)
    moved = [slot for slot in before if grown[slot] != before[slot]]
    assert {grown[slot] for slot in moved} == {4} and len(moved) < len(before) / 2
    assert sharding.shard_by_bytes(table.limit(0), 4, scratch + "/map").count() == 0
    assert sharding.latest_version(spark, scratch + "/map") == 2


def test_rerun_on_grown_documents_edits_the_stored_map(spark, tmp_path):
    rows = [(i, f"{i} " * (i % 97 + 1)) for i in range(3300)]
    found = []
    spark.conf.set(OUTPUT_CONF, str(tmp_path / "out"))
    try:
        for name, count in (("first", 3000), ("grown", 3300)):
            table = spark.createDataFrame(rows[:count], "doc_id long, text string")
            table.write.parquet(str(tmp_path / name / "documents.parquet"))
            found.append({r.doc_id: r for r in sharding.sharded_documents(spark, str(tmp_path / name)).collect()})
            # What a run that was stopped while it stored a map leaves behind.
            (tmp_path / "out" / "slot-map" / "version=2").mkdir(exist_ok=True)
    finally:
        spark.conf.unset(OUTPUT_CONF)
    first, grown = found
    assert len(first) == 3000 and len(grown) == 3300
    assert sum(grown[i].shard != first[i].shard for i in first) < 300
    held = collections.Counter()
    for r in grown.values():
        held[r.shard] += r.size
    assert max(held.values()) < 1.05 * min(held.values())
    assert sharding.latest_version(spark, str(tmp_path / "out" / "slot-map")) == 3
