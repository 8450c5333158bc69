"""Quality rules: text statistics and robust outliers among them.

Every document gets a few counts.  Documents that are too short or repeat
themselves fail at once.  For the others the counts become a vector of transformed
ratios, and each language and source gets the centre and covariance of its most
concentrated documents (minimum covariance determinant).  The fewer documents a
source has, the more its estimates are drawn towards those of its language.  A document
is rejected when its Mahalanobis distance from them is improbably large, so what is
usual in one source does not have to be usual in another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.chi_square import quantile, share_within
from shelfprice.llm.columns import carried
from shelfprice.session import cut_lineage

_SPACES = r"[ \t-\r]+"
_SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Share of a group that the estimates rest on; the rest may be anything.
COVERAGE = 0.75
#: Concentration steps; the determinant changes little after the first few.
STEPS = 4
#: Spread that is never held against a document, per dimension of the vector.  Most
#: groups have no repeats at all; with these, repeats below the base rule's limit
#: reject a document only together with something else.
_TOLERANCE = [0.05, 0.05, 0.08, 0.12]
_X = [f"x{i}" for i in range(len(_TOLERANCE))]
_PAIRS = [(i, j) for i in range(len(_X)) for j in range(i + 1)]
#: Documents, five per dimension, with which a source's own estimates count as much as
#: its language's.  The odds grow with the square of their number: a few odd documents
#: do not make a style, and a source of some dozens is judged by its own almost alone.
EVEN_SIZE = 5 * len(_X)
#: A rejected document is further out than this share of regular ones.
CONFIDENCE = 1 - 1e-9


def _held(**columns: Column) -> Column:
    """Columns computed once per row, for use inside functions over array elements.

    A projection may be merged into the next one, which would compute an array anew
    for each element; a generated row is not.
    """
    return F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()])))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns in ``COUNTS`` in place of the text; null has none of anything.

    Words are runs of characters other than ASCII white space.  ``n_symbols`` counts
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in runs of three that occur twice or more.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select(
        *kept,
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _held(words=F.array_remove(F.split(text, _SPACES), ""), lines=lines),
    )
    size = F.size("words")
    starts = F.when(size > 2, F.sequence(F.lit(0), size - 3)).otherwise(F.array().cast("array<int>"))
    run = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]))
    runs = split.select(
        *kept,
        "n_symbols",
        size.cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _held(runs=run),
    )
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    ordered = runs.select(*kept, *COUNTS[:4], _held(placed=F.when(repeats, placed)))

    def repeated(item: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("placed", i - 1)["run"])
        return F.coalesce(before == item["run"], F.lit(False)) | F.coalesce(
            F.get("placed", i + 1)["run"] == item["run"], F.lit(False)
        )

    starts = F.sort_array(F.transform(F.filter("placed", repeated), lambda item: item["at"]))
    covered = ordered.select(*kept, *COUNTS[:4], _held(starts=starts))
    # A run covers three words, less what the next repeated run covers as well.
    own = F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3))))
    total = F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)
    return covered.select(*kept, *COUNTS[:4], F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def _vector() -> list[Column]:
    """Ratios to the number of words, transformed to be roughly symmetric."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / words),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _estimates(rows: DataFrame, by: list[str]) -> DataFrame:
    """Centre ``m*`` and covariance ``c**`` of each group."""
    # The covariance of the most concentrated part is too small by a known factor.
    part = quantile(COVERAGE, len(_X))
    scale = COVERAGE / share_within(part, len(_X) + 2)
    moments = [F.avg(x).alias(f"m{i}") for i, x in enumerate(_X)]
    moments += [(F.coalesce(F.covar_pop(_X[i], _X[j]), F.lit(0.0)) * scale).alias(f"c{i}{j}") for i, j in _PAIRS]
    return rows.groupBy(*by).agg(*moments)


def _factored(estimates: DataFrame) -> DataFrame:
    """``estimates`` with the Cholesky factor ``l**`` of the covariance and the tolerance in its place."""
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        value = F.sqrt(F.greatest(rest, F.lit(0.0)) + _TOLERANCE[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
        estimates = estimates.withColumn(f"l{i}{j}", value)
    return estimates.drop(*[f"c{i}{j}" for i, j in _PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    steps: list[Column] = []
    for i, x in enumerate(_X):
        rest = F.col(x) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * steps[k] for k in range(i)), F.lit(0.0))
        steps.append(rest / F.col(f"l{i}{i}"))
    return sum((step * step for step in steps), F.lit(0.0))


def _medians(rows: DataFrame, by: list[str], side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """First estimates, from medians and median deviations, which outliers hardly move."""
    middle = rows.groupBy(*by).agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(_X)])
    away = [F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5).alias(f"s{i}") for i, x in enumerate(_X)]
    centre = [F.first(f"m{i}").alias(f"m{i}") for i in range(len(_X))]
    spread = rows.join(side(middle), by).groupBy(*by).agg(*centre, *away)
    covariance = [((1.4826 * F.col(f"s{i}")) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PAIRS]
    return spread.select(*by, *[f"m{i}" for i in range(len(_X))], *covariance)


def _concentrated(rows: DataFrame, by: list[str], few: bool = False) -> DataFrame:
    """Centre and covariance of the most concentrated documents of each group.

    With ``few`` groups the estimates are sent to the rows, so that a large group stays spread out.
    """
    side = F.broadcast if few else lambda estimates: estimates
    estimates = cut_lineage(_medians(rows, by, side))
    for _ in range(STEPS):
        distances = rows.join(side(_factored(estimates)), by).select(*by, *_X, _distance().alias("distance"))
        reach = distances.groupBy(*by).agg(F.percentile_approx("distance", COVERAGE).alias("reach"))
        estimates = cut_lineage(_estimates(distances.join(side(reach), by).where("distance <= reach"), by))
    return estimates


def _source_estimates(rows: DataFrame) -> DataFrame:
    """Estimates of every source in a language, drawn towards the language's if it has few documents."""
    names = [f"m{i}" for i in range(len(_X))] + [f"c{i}{j}" for i, j in _PAIRS]
    sizes = rows.groupBy("_lang", "_source").agg(F.count(F.lit(1)).cast("double").alias("_size"))
    language = _concentrated(rows, ["_lang"], few=True).select("_lang", *[F.col(n).alias(f"_{n}") for n in names])
    own = _concentrated(rows, ["_lang", "_source"]).join(sizes, ["_lang", "_source"]).join(F.broadcast(language), "_lang")
    weight = F.col("_size") ** 2 / (F.col("_size") ** 2 + EVEN_SIZE**2)
    drawn = [(weight * F.col(n) + (1 - weight) * F.col(f"_{n}")).alias(n) for n in names]
    return cut_lineage(_factored(own.select("_lang", "_source", *drawn)))


def judged(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """``docs`` without the text, with ``COUNTS``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` % of the words in repeated runs.  ``distance`` is the squared distance from
    the document's source in its language, null where the base rules failed.  Null
    languages and sources are values like others.  Repeated rows are judged alike and stay.
    Other columns stay too, but for those with the name of an added one.
    """
    inside, back = carried(docs, [text_col, *COUNTS, "base_failed", "distance", "kept"])
    names = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (lang_col, source_col)]
    text = F.col(f"`{text_col}`").alias("text")
    counted = text_counts(docs.select(*inside, text, names[0].alias("_lang"), names[1].alias("_source")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    vectors = [value.alias(x) for x, value in zip(_X, _vector())]
    rows = cut_lineage(counted.select("*", failed.alias("base_failed"), *vectors))
    estimates = _source_estimates(rows.where("NOT base_failed").select("_lang", "_source", *_X))
    distance = F.when(~F.col("base_failed"), _distance())
    near = F.coalesce(distance <= quantile(CONFIDENCE, len(_X)), F.lit(False))
    judgements = rows.join(estimates, ["_lang", "_source"], "left").withColumns({"distance": distance, "kept": near})
    return judgements.select(*back, *COUNTS, "base_failed", "distance", "kept")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged(docs).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
