import random
import re

import corpus_pipeline
from pricetide.llm import decontaminate, personal_data


def test_edit_distance_equals_the_full_matrix():
    draw = random.Random(2)
    for _ in range(100):
        pattern, text = (bytes(draw.choices(b"ab c", k=draw.randint(1, n))) for n in (30, 60))
        column = list(range(len(pattern) + 1))
        best = column[-1]
        for c in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(new[-1] + 1, column[i + 1] + 1, column[i] + (p != c)))
            column, best = new, min(best, new[-1])
        assert decontaminate.closest_end(pattern, text)[0] == best


def test_leaks_are_found_with_edits_and_in_capitals(spark, odd_docs, odd_texts):
    item = odd_texts[16][2000:2240].strip()
    edited = item[:50] + "#" + item[52:120] + "??" + item[120:]
    # The capital form of this letter is two letters, which count as edits.
    capitals = "".join(c if c == "ß" else c.upper() for c in item)
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(900, f"before  {edited} after"), (901, capitals.replace(" ", "\n"))], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, "nothing in any document is like this sentence")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.leaked_items(docs, benchmark).collect()}
    assert set(found) == {16, 900, 901} and {r.item_id for r in found.values()} == {1}
    assert found[16].distance == 0 and 0 < found[900].distance <= 5
    assert odd_texts[16][found[16].start : found[16].end] == item
    assert decontaminate.without_leaks(docs, benchmark).count() == docs.count() - 3


def test_short_items_are_found_whole(spark):
    """Invented questions; those under 32 bytes allow no edits, and the shortest keep to whole words."""
    items = ["what is 2+2?", "is it", "(a)", "été", "", None, "2", "what colour is the sky?", "is it"]
    texts = ["So: What  is\n2+2? Four.", "this item", "is it", "Is it? (A)", "sété", "Été 2", "22", "", None, "ask what colour is the sky? now", "ask what color is the sky?", "what is 2+2?" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    wanted = set()
    for i, text in enumerate(texts):
        text = re.sub(r"\s+", " ", (text or "").lower())
        for k, item in enumerate(items):
            edges = (r"(?<!\w)" if (item or "")[:1].isalnum() else "", r"(?!\w)" if (item or "")[-1:].isalnum() else "")
            if item and len(item) >= 16:
                edges = "", ""
            if item and re.search(edges[0] + re.escape(item) + edges[1], text):
                wanted.add((i, k))
    found = decontaminate.leaked_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted
    assert all(re.sub(r"\s+", " ", texts[r.doc_id].lower()[r.start : r.end]) == items[r.item_id] and r.distance == 0 for r in found)
    assert decontaminate.leaked_items(docs.limit(0), benchmark).count() == decontaminate.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_plain_spans_equal_the_patterns(spark, odd_docs, odd_texts):
    draw = random.Random(3)
    texts = ["a.b@c.d.e%f@g.h a@b@c.de", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4", "+1+12345678901", *("".join(draw.choices("a1.@+ -()é9", k=60)) for _ in range(300)), *(t for t in odd_texts if t)]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(rank, value):
        digits = [int(c) for c in value if c in "0123456789"]
        if rank == 1:
            return all(int(x) <= 255 for x in value.split("."))
        if rank == 2:
            doubled = [sum(divmod(d * 2, 10)) for d in digits[-2::-2]]
            return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
        return rank == 0 or 9 <= len(digits) <= 15

    for row in personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        spans = [(m.start(), rank + 1, m.end(), personal_data.KINDS[rank]) for rank, p in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id]) if valid(rank, m[0])]
        assert [tuple(s) for s in row.base] == sorted(spans)
    added = personal_data.personal_data(odd_docs).filter("size(added) > 0").collect()
    assert [(r.doc_id, r.added[0].kind) for r in added] == [(19, "email")]
    plan = personal_data.masked_documents(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_values_are_masked_where_they_stand(spark):
    """Invented contacts next to longer numbers that hold the same characters."""
    texts = {
        "host 1.2.3.4, version 1.2.3.456 and 991.2.3.4": "host [IP], version 1.2.3.456 and 991.2.3.4",
        "x1.2.3.4y a@b.example, 4a@b.example.": "x[IP]y [EMAIL], [EMAIL].",
        "+49 (30) 1234567 but not +49 (30) 12345678901234567": "[PHONE] but not +49 (30) 12345678901234567",
        "nothing": "nothing", None: None, "": "",
    }
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n_chars int")
    assert [r.text for r in personal_data.masked_documents(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_pipeline_on_a_small_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept.cache()
    assert docs.filter("text like '%@mail%'").count() == 0


def test_pipeline_keeps_one_row_of_each_text(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (2, "m n o p q r"), (3, "m n o p q r"), (3, "a text of its own"), (None, "m n o p q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_pipeline_drops_copies_with_a_fifth_changed(spark):
    words = [f"w{i}" for i in range(59)]
    # One changed word leaves 50 of 60 shingles shared, two leave 45 of 65.
    one = [*words[:20], "x", *words[21:]]
    other = [f"v{i}" for i in range(59)]
    two = [*other[:20], "x", *other[21:40], "y", *other[41:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, one, other, two], 1)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()} == {1, 3, 4}
