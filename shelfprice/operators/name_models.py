"""Models that learn from product names, trained and applied as Spark jobs.

* :func:`train_naive_bayes` / :func:`predict_naive_bayes` – multinomial naive
  Bayes over word unigrams and bigrams with add-one smoothing, per retailer.
  Scoring joins each product's features to the per-class feature counts (the
  fan-out of a feature is at most the number of classes) and adds the
  per-class constant terms through a join with the class table.
* :func:`train_brand_dictionary` / :func:`predict_brands` – learns the brands
  written in names and finds them in new names (word-aligned, ignoring case);
  a name with no known brand gets the capitalised word run that brands take
  in the names (before the pack size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def name_words(name: Column) -> Column:
    """Lower-cased words of a name (white-space runs split, ends trimmed); a
    null name has no words."""
    cleaned = F.trim(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), r"(?U)\s+", " "))
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def word_ngrams(words: Column, n: int) -> Column:
    """Contiguous ``n``-word sequences of a word array, joined by spaces."""
    grams = words
    for i in range(1, n):
        # The sequences so far, each with the word that follows it.
        shorter = F.slice(grams, 1, F.greatest(F.size(words) - i, F.lit(0)))
        following = F.slice(words, i + 1, F.greatest(F.size(words) - i, F.lit(0)))
        grams = F.zip_with(shorter, following, lambda gram, word: F.concat_ws(" ", gram, word))
    return grams


def features(name: Column, max_n: int = 2) -> Column:
    words = name_words(name)
    grams = [word_ngrams(words, n) for n in range(1, max_n + 1)]
    return F.concat(*grams) if len(grams) > 1 else grams[0]


# ---------------------------------------------------------------- naive Bayes
def train_naive_bayes(docs: DataFrame, group: str, label: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Returns ``(classes, feature_counts)`` learned from documents.

    classes: group, label, log_prior, log_norm (log of the class's feature
    total plus the group's vocabulary size); feature_counts: group, label,
    feature, n."""
    feats = docs.select(group, label, F.explode(features(F.col(text))).alias("feature"))
    counts = feats.groupBy(group, label, "feature").agg(F.count(F.lit(1)).alias("n"))
    vocab = feats.groupBy(group).agg(F.count_distinct("feature").alias("_v"))
    totals = counts.groupBy(group, label).agg(F.sum("n").alias("_total"))
    docs_per = docs.groupBy(group, label).agg(F.count(F.lit(1)).alias("_docs"))
    group_docs = Window.partitionBy(group)
    classes = (
        docs_per.join(totals, [group, label], "left")
        .join(vocab, group, "left")
        .select(
            group,
            label,
            F.log(F.col("_docs") / F.sum("_docs").over(group_docs)).alias("log_prior"),
            F.log(F.coalesce("_total", F.lit(0)) + F.coalesce("_v", F.lit(0)) + 1).alias("log_norm"),
        )
    )
    return classes, counts


def predict_naive_bayes(
    items: DataFrame, key: list[str], group: str, label: str, text: str, classes: DataFrame, counts: DataFrame
) -> DataFrame:
    """Most probable label per item (key columns, group and text given)."""
    feats = items.select(*key, group, F.explode(features(F.col(text))).alias("feature"))
    n_feats = items.select(*key, group, F.size(features(F.col(text))).alias("_k"))
    seen = (
        feats.join(counts, [group, "feature"])
        .groupBy(*key, label)
        .agg(F.sum(F.log(F.col("n") + 1)).alias("_seen"))
    )
    base = n_feats.join(classes, group).select(
        *key, label, (F.col("log_prior") - F.col("_k") * F.col("log_norm")).alias("_base")
    )
    scored = base.join(seen, key + [label], "left").select(
        *key, label, (F.col("_base") + F.coalesce("_seen", F.lit(0.0))).alias("score")
    )
    best = scored.groupBy(*key).agg(F.max(F.struct("score", label)).alias("_b"))
    return best.select(*key, F.col(f"_b.{label}").alias(label))


# ------------------------------------------------------------ brand labeler
def train_brand_dictionary(docs: DataFrame, brand: str) -> DataFrame:
    """Known brands learned from labelled documents: the lower-cased word
    sequence of each brand (``key``), its word count and its document count."""
    known = docs.where(F.col(brand).isNotNull() & (F.trim(F.col(brand)) != "")).groupBy(brand).agg(
        F.count(F.lit(1)).alias("support")
    )
    words = name_words(F.col(brand))
    return known.select(
        F.array_join(words, " ").alias("key"),
        F.size(words).alias("words"),
        "support",
        F.col(brand).alias("label"),
    ).where(F.col("words") >= 1)


def brand_span(name: Column) -> Column:
    """The brand as written by name structure: before the first word holding
    a digit (the pack size), the last run of capitalised words, never the
    product's first word; null when there is none."""
    words = F.split(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")), " ")
    first_digit = F.array_position(F.transform(words, lambda w: w.rlike("[0-9]")), True).cast("int")
    head = F.when(first_digit > 0, F.slice(words, 1, first_digit - 1)).otherwise(words)

    def extended(run: Column, word: Column) -> Column:
        """Bounds of the last run of capitals after one more word, which has number ``at``."""
        capital = (run["at"] > 1) & word.rlike(r"^\p{Lu}")
        start = F.when(capital & (run["end"] < run["at"] - 1), run["at"]).otherwise(run["start"])
        return F.struct((run["at"] + 1).alias("at"), start.alias("start"), F.when(capital, run["at"]).otherwise(run["end"]).alias("end"))

    none = F.struct(F.lit(1).alias("at"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    last = F.aggregate(head, none, extended)
    return F.when(last["end"] > 0, F.array_join(F.slice(head, last["start"], last["end"] - last["start"] + 1), " "))


def predict_brands(items: DataFrame, key: list[str], text: str, dictionary: DataFrame) -> DataFrame:
    """Brand of each item: the known brand whose words appear in the name
    (most words first, then most support); otherwise the name's brand span."""
    # Only runs as long as some brand; there are few lengths, however many brands.
    lengths = F.broadcast(dictionary.select(F.col("words").alias("_n")).distinct())
    # A row of its own, so that the words are split once and not again for every run.
    worded = items.select(*key, F.inline(F.array(F.struct(name_words(F.col(text)).alias("_words")))))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("_words") - F.col("_n") + 1), lambda i: F.array_join(F.slice("_words", i, F.col("_n")), " ")
    )
    exploded = worded.join(lengths, F.size("_words") >= F.col("_n")).select(*key, F.explode(runs).alias("key"))
    matched = exploded.join(dictionary, "key").groupBy(*key).agg(
        F.max(F.struct("words", "support", "label")).alias("_b")
    )
    return items.join(matched, key, "left").select(
        *key, F.coalesce(F.col("_b.label"), brand_span(F.col(text))).alias("label")
    )
