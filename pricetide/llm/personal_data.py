"""Personal data in texts by weak supervision, with built-in Spark functions only.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Looser
patterns propose further candidates, such as ``ann (at) host (dot) org`` or a national phone
number. Three labelers vote on every candidate: its shape, a gazetteer of known endings and
prefixes, and the words before it. Expectation-maximisation estimates how reliable each
labeler is from how often they agree, and its probabilities train a naive Bayes classifier
on the span's own features. Plain matches always stay; candidates join if the classifier
accepts them.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import read_table

KINDS = ("email", "ip", "card", "phone")
# Possessive groups keep long runs linear; the look-behind starts a match only where a run or
# the search itself starts, which is where the leftmost match must begin.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "loose_email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[(\[]\x20?at\x20?[)\]]\x20?[a-z0-9-]++(?:\x20?(?:\.|[(\[]\x20?dot\x20?[)\]])\x20?[a-z0-9-]++)++",
    "loose_phone": r"(?<![0-9.+-])\(?0[0-9]{1,4}\)?[\x20/-][0-9]{2,4}(?:[\x20-][0-9]{2,4}){1,3}(?![0-9.-])",
}
# Cheap tests that a text must pass to hold any match.
GATES = {
    "email": "contains(text, '@')", "ip": "contains(text, '.') AND text RLIKE '[0-9][.][0-9]'", "card": "text RLIKE '[0-9]'",
    "phone": "contains(text, '+')", "loose_email": "text RLIKE '(?i)[(\\\\[] ?at ?[)\\\\]]'", "loose_phone": "text RLIKE '0[0-9]'",
}
CONTEXT_CHARACTERS = 30
# Words before a span that announce it, in English, French, German and Spanish.
CUES = {
    "email": "mail|correo|courriel|contact|kontakt|write|schreib",
    "phone": "phone|tel|call|fax|mobil|handy|llame|appel|anruf",
}
# Common top-level domains, and the usual openings of national numbers.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "phone": r"^\(?0(1|2|3|4|5|6|7|8|9)",
}
# What each labeler is taken to be before any data: rates of votes on true and false spans.
PRIOR_TRUE, PRIOR_FALSE, PRIOR_WEIGHT, EM_STEPS = 0.8, 0.1, 20.0, 30
ACCEPT = 0.5


def _matches(kind: str) -> str:
    """Array of the kind's matches in ``text`` with the text before each; null without any."""
    pattern = PATTERNS[kind].replace("\\", "\\\\").replace("'", "\\'")
    found = f"regexp_extract_all(text, '{pattern}', 0)"
    row = f"named_struct('kind', '{kind}', 'i', i, 'gap', CAST(length(gap) AS BIGINT), 'value', m[i], 'before', lower(right(gap, {CONTEXT_CHARACTERS})))"
    row = row.replace("length(gap)", "length(g[i])").replace("right(gap,", "right(g[i],")
    inner = f"transform(sequence(0, size(m) - 1), i -> {row})"
    # One-element arrays bind the two intermediate results to names.
    bound = f"flatten(transform(filter(array({found}), m -> size(m) > 0), m -> flatten(transform(array(split(text, '{pattern}', -1)), g -> {inner}))))"
    return f"CASE WHEN {GATES[kind]} THEN {bound} END"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _valid(kind: str, value: str) -> str:
    """Whether a match of a plain kind passes its checks."""
    if kind == "ip":
        return f"forall(split({value}, '[.]'), p -> length(ltrim('0', p)) <= 3 AND CAST(right(p, 3) AS INT) <= 255)"
    if kind == "card":
        digit = f"CAST(substring(reverse({_digits(value)}), k, 1) AS INT)"
        luhn = f"aggregate(sequence(1, length({_digits(value)})), 0, (s, k) -> s + IF(k % 2 = 1, {digit}, 2 * {digit} - IF({digit} > 4, 9, 0)))"
        return f"CASE WHEN length({_digits(value)}) BETWEEN 12 AND 19 THEN {luhn} % 10 = 0 ELSE false END"
    if kind == "phone":
        return f"length({_digits(value)}) BETWEEN 9 AND 15"
    return "true"


def _is_plain(kind: str, value: str) -> str:
    return "(CASE " + " ".join(f"WHEN {kind} = '{k}' THEN {_valid(k, value)}" for k in KINDS) + " ELSE false END)"


def _votes(kind: str, value: str, before: str) -> list[str]:
    """The three labelers' votes on a candidate: shape, gazetteer, context."""
    mail = f"({kind} LIKE '%email')"
    shape = f"IF({mail}, {value} RLIKE '^[^ ]+ ?[^ ]+ ?[^ ]*$' OR {value} LIKE '%@%', length({_digits(value)}) BETWEEN 9 AND 15)"
    gazetteer = f"IF({mail}, {value} RLIKE '{GAZETTEER['email']}', {value} RLIKE '{GAZETTEER['phone'].replace(chr(92), chr(92) * 2)}' OR {value} LIKE '+%')"
    context = f"IF({mail}, {before} RLIKE '{CUES['email']}', {before} RLIKE '{CUES['phone']}')"
    return [shape, gazetteer, context]


def _features(kind: str, value: str, before: str) -> list[str]:
    """Categories of the span itself that the final classifier reads."""
    return [
        f"IF({kind} LIKE '%email', 'mail', 'phone')",
        f"CAST(least(length({value}) DIV 6, 6) AS STRING)",
        f"CASE WHEN {before} RLIKE '[:=] ?$' THEN 'colon' WHEN {before} RLIKE '[a-z] ?$' THEN 'word' ELSE 'other' END",
        f"CASE WHEN {before} RLIKE '{CUES['email']}|{CUES['phone']}' THEN 'cue' ELSE 'none' END",
    ]


def fit_span_classifier(patterns: list[tuple[tuple[bool, ...], tuple[str, ...], int]]) -> tuple[float, list[dict[str, float]]]:
    """Log odds of a true span: a constant, and one table per feature.

    ``patterns`` counts candidates by their votes and features. The number of patterns is
    bounded, whatever the number of texts. Expectation-maximisation treats the truth as
    hidden and the labelers as independent given it; priors keep rare patterns in place.
    """
    n_votes = len(patterns[0][0]) if patterns else 0
    true, false, share = [PRIOR_TRUE] * n_votes, [PRIOR_FALSE] * n_votes, 0.5
    belief = [0.0] * len(patterns)
    for _ in range(EM_STEPS):
        for p, (votes, _, _) in enumerate(patterns):
            odds = math.log(share / (1 - share))
            odds += sum(math.log(t / f) if v else math.log((1 - t) / (1 - f)) for v, t, f in zip(votes, true, false))
            belief[p] = 1 / (1 + math.exp(-odds))
        positive = sum(b * n for b, (_, _, n) in zip(belief, patterns))
        total = sum(n for _, _, n in patterns)
        share = (positive + PRIOR_WEIGHT / 2) / (total + PRIOR_WEIGHT)
        for k in range(n_votes):
            true[k] = (sum(b * n for b, (v, _, n) in zip(belief, patterns) if v[k]) + PRIOR_TRUE * PRIOR_WEIGHT) / (positive + PRIOR_WEIGHT)
            false[k] = (sum((1 - b) * n for b, (v, _, n) in zip(belief, patterns) if v[k]) + PRIOR_FALSE * PRIOR_WEIGHT) / (total - positive + PRIOR_WEIGHT)
    tables = []
    for k in range(len(patterns[0][1]) if patterns else 0):
        counts: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for b, (_, features, n) in zip(belief, patterns):
            counts[features[k]][0] += b * n
            counts[features[k]][1] += (1 - b) * n
        sums = [sum(c[side] for c in counts.values()) for side in (0, 1)]
        tables.append({value: math.log(c[0] / sums[0]) - math.log(c[1] / sums[1]) for value, c in counts.items()})
    return math.log(share / (1 - share)), tables


def _accepted(model: tuple[float, list[dict[str, float]]], kind: str, value: str, before: str) -> str:
    """The classifier as an expression: true for candidates it takes for personal data."""
    constant, tables = model
    if not tables:
        return "false"
    terms = [f"CASE {f} " + " ".join(f"WHEN '{v}' THEN {w:.6f}D" for v, w in t.items()) + " ELSE 0D END" for f, t in zip(_features(kind, value, before), tables)]
    return f"({kind} LIKE 'loose%' AND {constant:.6f}D + {' + '.join(terms)} > {math.log(ACCEPT / (1 - ACCEPT)):.6f}D)"


def _with_matches(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` and ``found``, an array of all raw matches of all kinds."""
    texts = docs.withColumn("text", F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    empty = "CAST(array() AS ARRAY<STRUCT<kind: STRING, i: INT, gap: BIGINT, value: STRING, before: STRING>>)"
    return texts.withColumn("found", F.expr("concat(" + ", ".join(f"coalesce({_matches(k)}, {empty})" for k in PATTERNS) + ")"))


def train_span_classifier(found: DataFrame) -> tuple[float, list[dict[str, float]]]:
    """Fit the classifier on all e-mail and phone matches, plain or loose, in ``found``."""
    candidates = found.select(F.explode("found").alias("m")).select("m.*").filter(f"kind LIKE 'loose%' OR (kind IN ('email', 'phone') AND {_is_plain('kind', 'value')})")
    votes = F.array(*(F.expr(f"coalesce({v}, false)") for v in _votes("kind", "value", "before")))
    features = F.array(*(F.expr(f) for f in _features("kind", "value", "before")))
    rows = candidates.groupBy(votes.alias("votes"), features.alias("features")).count().collect()
    return fit_span_classifier(sorted((tuple(r.votes), tuple(r.features), r["count"]) for r in rows))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, ``base`` and ``added``, arrays of (start, rank, end, kind).

    Positions are code points, end exclusive, in order of start and kind. Null and empty texts
    have no spans; repeated rows and null ids each return a row of their own. Added spans
    never overlap plain ones.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = _with_matches(texts, "text").select("doc_id", "found")
    model = train_span_classifier(found)
    rows = found.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.explode_outer("found").alias("m")).select("row", "doc_id", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("gap") + F.length("value")).over(before), F.lit(0)) + F.col("gap")
    rows = rows.withColumn("start", start).withColumn("base", F.expr(_is_plain("kind", "value"))).withColumn("added", F.expr(_accepted(model, "kind", "value", "before")))
    kind = F.regexp_replace("kind", "^loose_", "")
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), kind).alias("rank"), (F.col("start") + F.length("value")).alias("end"), kind.alias("kind"))
    both = rows.groupBy("row", "doc_id").agg(*(F.array_sort(F.collect_list(F.when(F.col(c), span))).alias(c) for c in ("base", "added")))
    apart = F.filter("added", lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    return both.select("doc_id", "base", apart.alias("added"))


# A found value never touches further digits, so the same characters within a longer number,
# such as 1.2.3.4 in 1.2.3.456, are something else and stay.
MASK_VALUES = r"""
aggregate(wanted, text, (t, w) ->
  regexp_replace(t, concat(IF(w.value RLIKE '^[0-9]' AND w.mask != '[EMAIL]', '(?<![0-9])', ''), '\\Q', w.value, '\\E(?![0-9])'), w.mask))
"""


def masked_documents(docs: DataFrame, text_column: str = "text", length_column: str | None = "n_chars") -> DataFrame:
    """``docs`` with each found value replaced by its kind, such as ``[EMAIL]``.

    All other columns stay, but ``length_column``, if present, follows the new length of texts
    that changed. Null and empty texts stay as they are.
    """
    columns = docs.columns
    texts = docs.select(F.struct("*").alias("given"), F.col(text_column).alias("text"))
    found = _with_matches(texts, "text")
    model = train_span_classifier(found)
    wanted = F.expr(f"filter(found, m -> {_is_plain('m.kind', 'm.value')} OR {_accepted(model, 'm.kind', 'm.value', 'm.before')})")
    longest = F.expr("array_sort(array_distinct(transform(wanted, m -> named_struct('n', -length(m.value), 'value', m.value, 'mask', concat('[', upper(replace(m.kind, 'loose_', '')), ']')))))")
    clean = found.withColumn("wanted", wanted).withColumn("wanted", longest).withColumn("masked", F.expr(MASK_VALUES))
    changed = F.size("wanted") > 0
    out = []
    for name in columns:
        value = F.col("given")[name]
        if name == text_column:
            value = F.when(changed, F.col("masked")).otherwise(value)
        elif name == length_column:
            value = F.when(changed, F.length("masked")).otherwise(value).cast(docs.schema[name].dataType)
        out.append(value.alias(name))
    return clean.select(*out)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    spans = personal_data(read_table(spark, folder, "documents"))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS]
    return spans.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
