"""Property tests of the code normal form against a plain Python statement of the rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions import normalize_code
from marketlake.functions.codes import WHITESPACE

ALPHABET = "abcXYZ019*" + WHITESPACE


def python_rule(code: str) -> str:
    return re.sub(r"\*+", "", code).strip().upper().replace(" ", "")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_normal_form_matches_python_rule_and_is_idempotent(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    once = df.select(normalize_code(F.col("c")).alias("n"))
    got = [r.n for r in once.collect()]
    assert got == [python_rule(c) for c in codes]
    twice = [r[0] for r in once.select(normalize_code(F.col("n"))).collect()]
    assert twice == got
