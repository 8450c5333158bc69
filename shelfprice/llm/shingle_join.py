"""Documents linked by the Jaccard similarity of their word shingles.

The distinct shingles of a document are ordered by their 64-bit key, and this
one global order is cut into fragments.  The overlap of two documents is counted
fragment by fragment and summed per pair; no row ever holds two whole sets.

Which pairs are counted is decided exactly, by what a link implies:

* a document with more unshared shingles than a link allows has no partner.
  The lowest part of the order is enough to find most such documents, so only
  that part of every set is shuffled;
* two linked documents share one of the rarest shingles of each (as many as a
  link may miss, and one), so only documents that meet there can be linked.  This
  too needs the lowest part of the order only, but for some short texts;
* in the first shingle that two sets share, all those ahead of it in the order are
  known to be unshared.  This and parity bitmaps, one of the lowest part of the order
  and one of the rest, bound the difference from below.

Copies with equal sets are one node.  Thousands of near copies are not compared
with each other: where documents meet in a shingle, all are first compared with
one of them (the most typical, then others), links are merged into components,
then every component is compared with the closest other one, and at last only
documents of components that are still apart are compared.  The components are
those of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import words
from shelfprice.operators.components import connected_components
from shelfprice.session import cut_lineage, drop_written, release_shuffles, ship_package, written_table

#: The global order is cut into this many fragments of equal width.
FRAGMENTS = 8
#: Fragments looked at to find documents with too many unshared shingles.
HEAD = 2
#: Leads drawn for each shingle, three of them in a first step.
DRAWS = 11
#: Columns of the parity bitmaps of the head and of the rest, 64 bits each.
_HEAD_BITMAP = [f"head_bits{i}" for i in range(3)]
_REST_BITMAP = [f"bits{i}" for i in range(8)]
_BITMAP = [*_HEAD_BITMAP, *_REST_BITMAP]
_SCHEMA = "doc long, n_shingles long, set_key long, fragments array<array<long>>, " + ", ".join(
    f"{c} long" for c in _BITMAP
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are lower-cased (A-Z) and compared as runs of ``shingle_words`` words;
    a shorter text is one shingle, and a text without words has none and links
    with nothing.  Two documents link when their shared shingles are at least
    ``min_percent`` % of all shingles of both.  ``component_id`` is the smallest
    id reachable over links.  Repeated rows stay repeated, rows that share an id
    but not a text are separate documents, a null text counts as empty, and
    a null id takes part in links but never names a component that has others.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    # Shingles are cheaper to compute again than to store.
    heads = rows.mapInArrow(_sets(shingle_words, HEAD), _SCHEMA)
    members = cut_lineage(heads.select("doc", "n_shingles", "set_key"))
    holders = _with_shared_shingles(heads, members, min_percent)
    release_shuffles(docs.sparkSession)
    texts = rows.join(holders.select("doc").distinct(), "doc", "left_semi")
    sets = written_table(
        texts.mapInArrow(_sets(shingle_words, FRAGMENTS), _SCHEMA)
        .join(holders.select("set_key"), "set_key", "left_semi")
        .dropDuplicates(["set_key"]),
        "shingle_sets",
    )
    release_shuffles(docs.sparkSession)
    labels = _components(sets, min_percent)
    drop_written(sets)
    labelled = members.join(labels, "set_key", "left").select(
        "doc",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component"),
    )
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("smallest", "doc").alias("component_id")
    )


def _sets(size: int, fragments: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns texts into shingle sets, giving the first ``fragments`` of each."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.arange(1, fragments + 1, dtype=np.uint64) << np.uint64(64 - FRAGMENTS.bit_length() + 1)
        for batch in batches:
            for low, high, data, offsets in words.text_slices(batch.column("text")):
                found = words.split_words(data, offsets)
                yield _batch(batch.column("doc")[low:high], found, words.word_keys(found, True), size, cuts)

    return convert


def _batch(ids: pa.Array, found: words.Words, keys: np.ndarray, size: int, cuts: np.ndarray) -> pa.RecordBatch:
    runs = words.Runs(keys)
    starts, counts = words.run_starts(found.first, size)
    shingles = np.split(runs.keys(starts, size), np.cumsum(counts)[:-1])
    parts, ends, totals, set_keys, bitmaps = [], [], [], [], []
    for i, own in enumerate(shingles):
        first, length = found.first[i], found.first[i + 1] - found.first[i]
        if 0 < length < size:
            own = runs.keys(np.array([first]), length)
        own = np.unique(own)
        totals.append(len(own))
        set_keys.append(words.mixed(np.array([words.mixed(own).sum(dtype=np.uint64) + np.uint64(len(own))]))[0])
        stops = np.searchsorted(own, cuts[:-1], "left").tolist() + [
            len(own) if len(cuts) == FRAGMENTS else int(np.searchsorted(own, cuts[-1], "left"))
        ]
        head, rest = own[: stops[HEAD - 1]], own[stops[HEAD - 1] :]
        bitmaps.append(np.concatenate([_parity(head, len(_HEAD_BITMAP)), _parity(rest, len(_REST_BITMAP))]))
        parts.append(own[: stops[-1]])
        ends.append(np.diff(stops, prepend=0))
    widths = np.concatenate(ends)
    values = pa.array(np.concatenate(parts).view(np.int64))
    inner = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(widths)]), pa.int32()), values)
    outer = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * len(cuts), pa.int32()), inner)
    columns = [ids, pa.array(totals, pa.int64()), pa.array(np.array(set_keys, np.uint64).view(np.int64)), outer]
    columns += [pa.array(column) for column in np.array(bitmaps).T.copy()]
    return pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "set_key", "fragments", *_BITMAP])


def _parity(keys: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap of ``longs`` 64-bit numbers: whether an odd number of keys fall on each bit."""
    bits = (keys % np.uint64(64 * longs)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=64 * longs) & 1).view(np.int64)


def _spare(n: Column, min_percent: int) -> Column:
    """Shingles of a set of ``n`` that a linked partner may lack."""
    return F.floor(n * (100 - min_percent) / F.lit(100)).cast("long")


def _with_shared_shingles(heads: DataFrame, members: DataFrame, min_percent: int) -> DataFrame:
    """``set_key, doc``: one holder of each set that may have a partner."""
    shingles = heads.select("set_key", F.explode(F.flatten("fragments")).alias("shingle"))
    unshared = (
        shingles.groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
        .where("set_key = other")
        .groupBy("set_key")
        .agg(F.count(F.lit(1)).alias("unshared"))
    )
    holders = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("n"))
    return cut_lineage(
        holders.join(unshared, "set_key", "left")
        .where(F.coalesce("unshared", F.lit(0)) <= _spare(F.col("n"), min_percent))
        .select("set_key", "doc")
    )


def _components(sets: DataFrame, min_percent: int) -> DataFrame:
    """``set_key, component`` of all sets that are linked with another."""
    meetings = written_table(_meetings(sets, min_percent), "meetings")
    release_shuffles(sets.sparkSession)
    fragments = sets.select("set_key", "n_shingles", F.posexplode("fragments").alias("fragment", "shingles"))
    components = labels = None

    def compare(pairs: DataFrame) -> int:
        """Merges the components that the pairs link, and returns the number of links."""
        nonlocal components, labels
        links = written_table(_linked(pairs, fragments, min_percent), "links")
        found = links.count()
        if components is None:
            components = connected_components(links)
        elif found:
            # What was linked before is told by each set's component.
            before = components
            components = connected_components(links.union(before))
            drop_written(before)
        labels = components.withColumnRenamed("node", "set_key")
        drop_written(links)
        release_shuffles(sets.sparkSession)
        return found

    # A set that has a link already is likelier to have more than one drawn from all.
    drawn = [F.struct("linked", F.xxhash64("set_key", "shingle", F.lit(draw))) for draw in range(DRAWS)]
    for leads in ([F.col("typical")], drawn[:3], drawn[3:]):
        compare(_with_leads(_with_components(meetings, labels), leads, min_percent))
    near = written_table(_across_components(_with_components(meetings, labels), min_percent), "near_pairs")
    drop_written(meetings)
    release_shuffles(sets.sparkSession)
    # While most of the closest pairs are links, they spare comparing all pairs of the components that they merge.
    compared, linked = 0, 0
    while 2 * linked >= compared and not near.isEmpty():
        closest = written_table(_closest(_still_apart(near, labels)), "closest_pairs")
        compared, linked = closest.count(), compare(closest)
        rest = _still_apart(near.join(closest, ["src", "dst"], "left_anti"), labels).select("src", "dst", "meet")
        rest = written_table(rest, "near_pairs")
        drop_written(near)
        drop_written(closest)
        near = rest
    if not near.isEmpty():
        compare(near.select("src", "dst"))
    drop_written(near)
    return labels


def _with_components(meetings: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``meetings`` with the component of each set, itself if it has no link yet."""
    if labels is None:
        return meetings.withColumns({"component": F.col("set_key"), "linked": F.lit(False)})
    return meetings.join(labels, "set_key", "left").withColumns(
        {"linked": F.col("component").isNotNull(), "component": F.coalesce("component", "set_key")}
    )


def _meetings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Sets and the shingles in which linked sets meet.

    The head of the order is enough where it holds more shingles than a link may
    miss in one of the two sets.  Sets with fewer there meet in all their shingles.
    """
    head = F.flatten(F.slice("fragments", 1, HEAD))
    thin = sets.where(F.size(head) <= _spare(F.col("n_shingles"), min_percent))
    # Inverted, so that shingles of the two kinds never meet.
    whole = F.transform(F.flatten("fragments"), lambda shingle: F.bitwise_not(shingle))
    return _rarest(sets.withColumn("shingles", head), min_percent).unionByName(
        # Here the shingles ahead are of the whole order, which the bitmaps cover already.
        _rarest(thin.withColumn("shingles", whole), min_percent).withColumn("ahead", F.lit(0))
    )


def _rarest(sets: DataFrame, min_percent: int) -> DataFrame:
    """The rarest of the given shingles of each set, of which linked sets share one.

    Shingles that no other set has come first and can be shared with none, so
    they only shorten what is left to list.  ``ahead`` counts the shingles of the set
    that come before the listed one.
    """
    own = ["set_key", "n_shingles", *_BITMAP]
    shingles = sets.select("set_key", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = (
        shingles.join(shared, "shingle")
        .groupBy("set_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("order"),
            F.avg("holders").alias("typical"),
        )
    )
    unshared = F.col("size") - F.size("order")
    wanted = _spare(F.col("n_shingles"), min_percent) + 1 - unshared
    return (
        sets.select(*own, F.size("shingles").alias("size"))
        .join(ranked, "set_key")
        .where(wanted > 0)
        .select(
            *own,
            "typical",
            unshared.alias("unshared"),
            F.posexplode(F.slice("order", F.lit(1), wanted.cast("int"))).alias("place", "item"),
        )
        .select(*own, "typical", F.col("item.shingle").alias("shingle"), (F.col("unshared") + F.col("place")).alias("ahead"))
    )


def _apart(a: str, b: str) -> Column:
    """The least number of shingles that one of two sets has and the other lacks.

    It is right in the first shingle that the sets share, though perhaps not in later ones.
    """

    def differing(columns: list[str]) -> Column:
        return reduce(add, (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in columns))

    ahead = F.col(f"{a}.ahead") + F.col(f"{b}.ahead")
    return F.greatest(ahead, differing(_HEAD_BITMAP).cast("long")) + differing(_REST_BITMAP)


def _may_link(a: str, b: str, min_percent: int) -> Column:
    """False where sizes, bitmaps or the shingles ahead rule a link out.

    Linked sets pass in the first shingle they share, though perhaps not in later ones.
    """
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    # |A ^ B| <= (n + m) * (100 - p) / (100 + p) for every linked pair.
    return (100 * F.least(n, m) >= min_percent * F.greatest(n, m)) & (
        _apart(a, b) * (100 + min_percent) <= (n + m) * (100 - min_percent)
    )


def _with_leads(met: DataFrame, leads: list[Column], min_percent: int) -> DataFrame:
    """Pairs of sets with the leads of each shingle that are of another component.

    A lead is the set that is last in an order: how typical its shingles are, or one
    drawn at random, sets with a link first, so that a set meets other leads in other
    shingles and draws.  One link is enough to merge two components, so only the pair
    that seems closest is given for each two of them.
    """
    own = [F.struct(lead.alias("order"), "set_key", "component", "n_shingles", "ahead", *_BITMAP) for lead in leads]
    split = met.groupBy("shingle").agg(
        F.array(*[F.max(lead) for lead in own]).alias("leads"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    share = _apart("a", "b") / (F.col("a.n_shingles") + F.col("b.n_shingles"))
    return (
        met.alias("a")
        .join(split.where("low != high").select("shingle", F.inline("leads")).alias("b"), "shingle")
        .where("a.component != b.component")
        .where(_may_link("a", "b", min_percent))
        .groupBy(F.least("a.component", "b.component").alias("low"), F.greatest("a.component", "b.component").alias("high"))
        .agg(F.min(F.struct(share.alias("apart"), F.col("a.set_key").alias("src"), F.col("b.set_key").alias("dst"))).alias("pair"))
        .select("pair.src", "pair.dst")
    )


def _across_components(met: DataFrame, min_percent: int) -> DataFrame:
    """All pairs of different components that may be linked, and in how many shingles they ``meet``."""
    return (
        met.alias("a")
        .join(
            met.alias("b"),
            (F.col("a.shingle") == F.col("b.shingle"))
            & (F.col("a.component") < F.col("b.component"))
            & _may_link("a", "b", min_percent),
        )
        .groupBy(F.col("a.set_key").alias("src"), F.col("b.set_key").alias("dst"))
        .agg(F.count(F.lit(1)).alias("meet"))
    )


def _still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose sets are of different components, with both ``components``."""
    for end in ("src", "dst"):
        of_end = labels.select(F.col("set_key").alias(end), F.col("component").alias(f"{end}_component"))
        pairs = pairs.join(of_end, end, "left")
    ends = [F.coalesce("src_component", "src"), F.coalesce("dst_component", "dst")]
    return pairs.where(ends[0] != ends[1]).select("src", "dst", "meet", F.array(*ends).alias("components"))


def _closest(pairs: DataFrame) -> DataFrame:
    """For every component its pair that meets most often, so never more pairs than components."""
    return (
        pairs.select(F.explode("components").alias("component"), F.struct("meet", "src", "dst").alias("pair"))
        .groupBy("component")
        .agg(F.max("pair").alias("pair"))
        .select("pair.src", "pair.dst")
        .distinct()
    )


def _linked(pairs: DataFrame, fragments: DataFrame, min_percent: int) -> DataFrame:
    """The pairs that are links, from their overlaps summed over fragments."""
    left = fragments.select(F.col("set_key").alias("src"), "fragment", F.col("n_shingles").alias("n"), F.col("shingles").alias("a"))
    right = fragments.select(F.col("set_key").alias("dst"), "fragment", F.col("n_shingles").alias("m"), F.col("shingles").alias("b"))
    return (
        pairs.join(left, "src")
        .join(right, ["dst", "fragment"])
        .groupBy("src", "dst")
        .agg(F.sum(F.size(F.array_intersect("a", "b"))).alias("both"), F.first(F.col("n") + F.col("m")).alias("sizes"))
        .where(100 * F.col("both") >= min_percent * (F.col("sizes") - F.col("both")))
        .select("src", "dst")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, min_percent=85)
