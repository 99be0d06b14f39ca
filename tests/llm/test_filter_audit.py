import itertools
import random
import re

from pricetide.llm.filter_audit import failure_cells, filter_steps


def brute_force(docs, labels):
    """Every order applied filter by filter to the rows themselves."""
    word = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    rows = []
    for doc_id, text, lang in docs:
        text = text or ""
        words, capitals = word(text), len(re.findall("[A-Z]", text))
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and i < doc_id for i, t, _ in docs),
        }
        rows.append((lang or "", {k for k, v in fails.items() if v}, *labels.get(doc_id, (0, 0))))
    out, orders = {}, ["".join(o) for o in itertools.permutations("ABCDE")]
    for part in {row[0] for row in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left, gone = [row for row in rows if row[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                redundant = sum(letter in row[1] for row in gone)
                gone += removed
                alone = sum(row[1] == {letter} for row in left + gone)
                shapley[letter] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant, alone, sum(r[2] for r in removed), sum(r[3] for r in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_every_step_equals_brute_force(spark):
    """Invented texts on both sides of every filter's limit, with repeats, nulls and very long ones."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [
        None, "", " \n", "Short text", " ".join(words[:200]), " ".join(words[:199]), " ".join(words[:100] * 2), " ".join(words[:99] * 2 + ["w98"] * 2),
        " ".join(words) + " #", "\t".join(words) + "A" * 30, "\n".join(words) + "A" * 60, " ".join(words * 200), "é" * 100 + "ABC", "é" * 97 + "ABC",
    ]
    docs = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(150)]
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 150, 2)}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, mask int, part string").repartition(7)
    marks = spark.createDataFrame([(i, *m, "x") for i, m in labels.items()] + [(None, 1, 1, "x"), (0, 0, None, "x")], "doc_id long, quality int, toxic int, lang string")
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_steps(failure_cells(frame, marks)).collect()}
    assert found == brute_force(docs, labels)


def test_repeated_rows_and_no_rows(spark):
    schema, marks = "doc_id long, text string, lang string", spark.createDataFrame([], "doc_id long, quality int, toxic int")
    twice = failure_cells(spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en")], schema), marks)
    assert {(row.mask, row.documents) for row in twice.collect()} == {(1, 1), (17, 2)}
    assert filter_steps(failure_cells(spark.createDataFrame([], schema), marks)).count() == 0
