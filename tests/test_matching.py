"""Suggested reference resources against comparing every name with every key."""

import random

from pricetide.operators.matching import suggest_matches, unreferenced_keys


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(draw: random.Random, text: str) -> str:
    letters = list(text)
    for _ in range(draw.randint(1, 3)):
        at = draw.randint(0, len(letters))
        letters[at : at + draw.randint(0, 1)] = draw.choice(["", "A", "É", "漢", "7"])
    return "".join(letters)


def test_all_pairs_within_two_edits(spark):
    draw = random.Random(1)
    known = {"".join(draw.choices("AB7_É", k=draw.choice([1, 2, 3, 6, 12, 23, 24, 25, 26, 60, 400]))) for _ in range(80)}
    names = {changed(draw, key) for key in known for _ in range(3)} | set(list(known)[:10]) | {"A", "AB"}
    dim = spark.createDataFrame([(key, f"Plant {key}") for key in known], "resource_key string, plant_name string")
    asked = spark.createDataFrame([(name,) for name in [*names, *names, None, ""]], "name_key string")
    found = sorted(tuple(row) for row in suggest_matches(asked, dim).collect())
    assert found == sorted((n, k, d, f"Plant {k}") for n in names if n for k in known if (d := edits(n, k)) in (1, 2))


def test_names_without_a_reference_row(spark):
    prices = spark.createDataFrame([(" a 1 ",), ("A1",), ("b2",), (" ",), (None,)], "resource_name string")
    dim = spark.createDataFrame([("B2", "Plant")], "resource_key string, plant_name string")
    assert [row.name_key for row in unreferenced_keys(prices, dim).collect()] == ["A1"]
