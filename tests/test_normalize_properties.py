"""Cleaning and rule predicates on random text, against a plain-Python statement of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnguard.functions import normalize as N
from txnguard.functions import rules as R

# Random text drawn from characters that matter to the rules, including
# look-alikes (full-width digits, no-break space) made up for the test.
ALPHABET = list("0123456789.,$ -+eE\t\n") + [" ", "１", "a", "B", "é", "ß"]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=300)


def py_trim(s):
    return None if s is None else s.strip(" ")


def py_strip_currency(s):
    if s is None:
        return None
    s = py_trim(s).replace(",", "")
    return s[1:] if s.startswith("$") else s


def py_pad(s):
    if s is None:
        return None
    if re.fullmatch(r"[0-9]+", s):
        return s + ".00"
    if re.fullmatch(r"[0-9]+\.[0-9]", s):
        return s + "0"
    return s


def py_amount_ok(s):
    return s is not None and re.fullmatch(r"[0-9]+\.[0-9]{2}", s) is not None and float(s) < 100_000_000


def py_missing(s):
    return s is None or py_trim(s) == ""


@settings(max_examples=4, deadline=None)
@given(texts)
def test_cleaning_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    c = F.col("v")
    out = df.select(
        "v",
        N.trim_spaces(c).alias("trimmed"),
        N.strip_currency(c).alias("stripped"),
        N.clean_amount(c).alias("clean"),
        R.amount_ok(N.clean_amount(c)).alias("ok"),
        R.is_missing(c).alias("missing"),
        N.fold_upper(N.fold_upper(c)).alias("upper2"),
        N.fold_upper(c).alias("upper1"),
    ).collect()
    for r in out:
        assert r.trimmed == py_trim(r.v)
        assert r.stripped == py_strip_currency(r.v)
        assert r.clean == py_pad(py_strip_currency(r.v))
        assert r.ok == py_amount_ok(r.clean)
        assert r.missing == py_missing(r.v)
        assert r.upper2 == r.upper1
