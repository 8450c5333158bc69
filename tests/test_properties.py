"""Property tests: formatted prices parse back, and no text makes the price
or pack-size expressions fail (ANSI mode is on)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfprice.functions.packs import corrected_pack_amount, parse_pack_size, standardize_pack_size
from shelfprice.functions.prices import clean_price


def _euro(cents: int, style: int) -> str:
    euros, cc = divmod(cents, 100)
    grouped = f"{euros:,}".replace(",", ".")
    return [
        f"{euros},{cc:02d}€ / UN",
        f"€{grouped},{cc:02d}/kg",
        f"{euros}.{cc:02d}",
        f"{grouped},{cc:02d} € / KG",
    ][style]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 3)), min_size=1, max_size=40))
def test_formatted_prices_parse_back(spark, values):
    rows = [(_euro(c, s), c) for c, s in values]
    df = spark.createDataFrame(rows, "t string, cents long")
    for r in df.select(clean_price(F.col("t")).alias("p"), "cents").collect():
        assert round(r.p * 100) == r.cents


TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT | st.from_regex(r"[0-9]{1,25}(,[0-9]{1,3})? ?(x|×)? ?[0-9]{0,20} ?(kg|g|ml|l|cl|un|dozen|mt|m)", fullmatch=True), min_size=1, max_size=30))
def test_any_text_is_safe(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    parsed = parse_pack_size(F.col("t"))
    out = df.select(
        clean_price(F.col("t")).alias("p"),
        F.inline(F.array(standardize_pack_size(parsed))),
        corrected_pack_amount(F.col("t")).alias("c"),
    )
    assert out.count() == len(texts) + 1
