import random

import pytest

SCHEMA = "doc_id long, text string, shard int, label string"


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with nulls, copies, near copies, periodic runs, shared passages and made-up contacts."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = prose(150), prose(60)
    near = base.split(" ")
    near[70] = "changed"
    return [
        None, "", "  \n\t ", "one", "one", "One", "a b c d", "a b c d e", "x" * 700, "ab" * 500, base, base, base.upper(), " ".join(near),
        f"{prose(80)}\n{passage}\n{prose(30)}", f"{prose(40)} {passage}", prose(9000), "Same line here\n" * 40, f"{prose(60)} ann@mail.example.org or +49 (30) 1234567, 10.0.0.1, 4111 1111 1111 1111",
        "write to ann (at) host (dot) org", *(prose(draw.randint(1, 120)) for _ in range(60)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with columns whose names clash with those that operators add; one row has no id."""
    rows = [(i, t, None if i % 2 else i, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, (None, "a row without an id", 1, None)], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
