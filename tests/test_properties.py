"""Property tests of the shared expressions against plain-Python definitions."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepulse.functions.rounding import ratio_half_even, ratio_half_up
from carepulse.functions.text import clean_text
from carepulse.plans import queries as q
from tests.compare import assert_same


def half_even(n, d):
    x = Fraction(n, d)
    whole, rem = divmod(x.numerator, x.denominator)
    twice = 2 * rem
    if twice > x.denominator or (twice == x.denominator and whole % 2):
        whole += 1
    return whole


def half_up(n, d):
    x = abs(Fraction(n, d))
    whole, rem = divmod(x.numerator, x.denominator)
    if 2 * rem >= x.denominator:
        whole += 1
    return whole if Fraction(n, d) >= 0 else -whole


pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_ratio_rounding_matches_exact_fractions(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(ratio_half_even(F.col("n"), F.col("d")), ratio_half_up(F.col("n"), F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(half_even(n, d), half_up(n, d)) for n, d in rows]


def title_by_rule(s):
    """Trim Unicode white space, then upper-case the first letter of each run of letters."""
    s = s.strip(" \t\n\x0b\x0c\r\x85\xa0           "
                "     　")
    out, prev_letter = [], False
    for ch in s:
        letter = ch.isalpha()
        out.append((ch.lower() if prev_letter else ch.upper()) if letter else ch)
        prev_letter = letter
    return "".join(out)


alphabet = st.sampled_from(list("abcXYZ éÉöÖñÑ'-.0123\t") + [" ", "　"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=50))
def test_title_case_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]
    assert got == [title_by_rule(v) for v in values]


def test_summaries_do_not_depend_on_partition_count(spark, odd):
    names = ["weekly_summary", "specialty_summary", "staff_summary", "sql_specialty_performance",
             "sql_staff_league", "no_show_streaks", "recon_schedule_conflicts"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: getattr(q, n)(spark, odd).collect() for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in names:
        assert_same(results["1"][n], results["13"][n], ordered=n not in ("no_show_streaks", "recon_schedule_conflicts"))
