"""Text functions against their plain-Python statements, on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricetide.functions.columns import unique_names, unique_names_py
from pricetide.functions.text import WHITE_SPACE_CHARS, resource_key, strip_text, title_case

ALPHABET = st.sampled_from(list("aZéßİ_-1 9'") + ["\t", "\xa0", " ", "\x1c", "Ω", "ж"])
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=25)


def py_title(s: str) -> str:
    return "".join(m[:1].upper() + m[1:].lower() if m[:1].isalpha() else m for m in re.findall(r"[^\W\d_]+|[\W\d_]+", s))


def collect(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    return [r[0] for r in df.select(fn("t")).collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_strip_matches_python(spark, texts):
    assert collect(spark, texts, strip_text) == [t.strip() for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_resource_key_matches_python(spark, texts):
    assert collect(spark, texts, resource_key) == ["".join(c for c in t.upper() if c not in WHITE_SPACE_CHARS) for t in texts]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(st.sampled_from(list("aZé_-1 ")), max_size=12), min_size=1, max_size=25))
def test_title_case_matches_letter_runs(spark, texts):
    assert collect(spark, texts, title_case) == [py_title(t) for t in texts]


def test_title_case_examples(spark):
    texts = ["bess_unit", "non-sched gen", "RU", "Regulating Up", "", "gen2x"]
    assert collect(spark, texts, title_case) == ["Bess_Unit", "Non-Sched Gen", "Ru", "Regulating Up", "", "Gen2X"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["a", "a_1", "a_2", "b", "col"]), min_size=1, max_size=6), min_size=1, max_size=5))
def test_unique_names_matches_python(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "n ARRAY<STRING>")
    got = [list(r[0]) for r in df.select(unique_names(df["n"])).collect()]
    assert got == [unique_names_py(r) for r in rows]
