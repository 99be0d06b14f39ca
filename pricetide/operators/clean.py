"""Cleaning raw feed lines into typed prices with one row per price key.

Order of work: parse and decode every line, drop invalid lines, keep one line per
``(time_interval, resource_name, commodity_type)`` and stamp the run's provenance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import decode_commodity, decode_region
from ..functions.ordering import deal_by_key
from ..functions.text import battery_flag, strip_text, title_case
from ..functions.time import format_timestamp, parse_interval, parse_pattern
from ..settings import CLEAN_COLUMNS, MISSING_TOKENS, PRICE_KEY, RunSettings

# A decimal number, optionally signed, with an optional exponent (no nan or infinity).
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

ARRIVAL = ("file_date", "folder", "line_no")


def parse_price(c: Column | str) -> Column:
    """Trimmed decimal text as a double; anything else (nan, tokens, junk) is null."""
    raw = F.col(c) if isinstance(c, str) else c

    def number(text: Column) -> Column:
        return F.when(text.rlike(_DECIMAL), text.try_cast("double"))

    # Most prices need no stripping, so they are tried as they are first.
    return F.coalesce(number(raw), number(strip_text(raw)))


def null_missing_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Empty text and the feed's missing-value tokens become null; other text is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*tokens) & (col != F.lit("")), col)


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = (), extra_time_formats: tuple[str, ...] = ()) -> DataFrame:
    """Parse time and price, decode and title-case codes, strip the resource name.

    Carries the line identity and arrival order (file_id, line_no, file_date, folder)
    plus any ``keep`` columns.
    """
    return lines.select(
        *keep,
        "file_id",
        "line_no",
        "file_date",
        "folder",
        parse_interval("time_interval", extra_time_formats).alias("time_interval"),
        decode_region("region_name").alias("region_name"),
        title_case(decode_commodity("commodity_type")).alias("commodity_type"),
        title_case("resource_type").alias("resource_type"),
        strip_text("resource_name").alias("resource_name"),
        parse_price("marginal_price").alias("marginal_price"),
    )


def invalid_reason() -> Column:
    """First validity rule a typed line fails, in order, or null when it is valid."""
    return (
        F.when(F.col("time_interval").isNull(), F.lit("bad_time"))
        .when(F.coalesce(F.col("resource_name"), F.lit("")) == "", F.lit("no_resource"))
        .when(F.col("commodity_type").isNull(), F.lit("no_commodity"))
        .when(F.col("marginal_price").isNull(), F.lit("bad_price"))
    )


def where_parsed(typed: DataFrame, condition: Column) -> DataFrame:
    """Typed lines that meet ``condition``, with every field parsed once.

    They are unpacked from a list of one, as a filter would move into the file join and parse
    the fields it names again there, each time it names them.
    """
    return typed.select(F.inline(F.when(condition, F.array(F.struct(*typed.columns)))))


def drop_invalid_rows(typed: DataFrame) -> DataFrame:
    """Keep lines with a readable time, a resource, a commodity and a price.

    Null regions and zero or negative prices stay; duplicate keys all remain.
    """
    return where_parsed(typed, invalid_reason().isNull())


def quarantine_invalid_rows(typed: DataFrame) -> DataFrame:
    """Lines that cleaning drops, with the first reason each fails."""
    return where_parsed(typed, invalid_reason().isNotNull()).withColumn("reason", invalid_reason())


def dedup_prices(valid: DataFrame, expected: int | None = None) -> DataFrame:
    """One line per price key: smallest decoded region (nulls last), then earliest arrival.

    The key includes the interval, so even a resource holding a large share of all rows
    spreads over many window partitions. Lines are dealt by key first and sorted once, there:
    ranking without this would also sort every input split before the shuffle. With the
    ``expected`` number of lines, a long history is dealt to more tasks.
    """
    order = [F.col("region_name").asc_nulls_last()] + [F.col(c).asc() for c in ARRIVAL]
    first = Window.partitionBy(*PRICE_KEY).orderBy(*order)
    dealt = deal_by_key(valid, PRICE_KEY, expected)
    return dealt.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")


def add_provenance(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Battery flag plus the run's publisher, source address and ingest time, in clean order."""
    return df.withColumns(
        {
            "is_battery": battery_flag("resource_name"),
            "source": F.lit(settings.source),
            "source_url": F.lit(settings.source_url),
            "ingested_at_utc": F.lit(settings.ingested_at_text),
        }
    )


def clean_prices(lines: DataFrame, settings: RunSettings, keep_arrival: bool = False, expected: int | None = None) -> DataFrame:
    """Raw feed lines, about ``expected`` of them, to typed, decoded, deduplicated prices in the clean layout."""
    kept = dedup_prices(drop_invalid_rows(typed_lines(lines, extra_time_formats=settings.extra_time_formats)), expected)
    out = add_provenance(kept, settings)
    extra = list(ARRIVAL) + ["file_id"] if keep_arrival else []
    return out.select(*CLEAN_COLUMNS, *extra)


def sort_clean(clean_with_arrival: DataFrame) -> list[Column]:
    """Display order of clean rows: interval, region (nulls last), then arrival."""
    return [
        F.col("time_interval").asc(),
        F.col("region_name").asc_nulls_last(),
    ] + [F.col(c).asc() for c in ARRIVAL]


def late_rows(typed: DataFrame) -> DataFrame:
    """Lines whose interval date differs from their file's market day."""
    interval_date = F.to_date("time_interval")
    dated = typed.select("file_id", "line_no", "file_date", "time_interval")
    return where_parsed(dated, interval_date != F.col("file_date")).select(
        "file_id",
        "line_no",
        "file_date",
        interval_date.alias("interval_date"),
        F.datediff("file_date", interval_date).cast("int").alias("days_late"),
    )


def time_formats_used(lines: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """Lines of each file by the first format that reads their time, or ``unreadable``.

    Equal texts of a file are counted before they are parsed.
    """
    text = strip_text("time_interval")
    first = F.coalesce(*(F.when(parse_pattern(text, f).isNotNull(), F.lit(f)) for f in formats), F.lit("unreadable"))
    texts = lines.select("file_id", "line_no", "file_date", "time_interval").distinct()
    counted = texts.groupBy("file_id", "file_date", "time_interval").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("format", first).groupBy("file_id", "file_date", "format").agg(F.sum("n").alias("lines"))


def key_conflicts(valid: DataFrame) -> DataFrame:
    """Price keys delivered more than once, with their distinct prices and regions.

    Landing copies of one (file_id, line_no) count once. They share the key, so lines are
    shuffled once, by key, and only those of repeated keys are compared further.
    """
    lines = valid.select("file_id", "line_no", *PRICE_KEY, "marginal_price", "region_name").repartition(*PRICE_KEY).distinct()
    counted = lines.withColumn("_lines", F.count(F.lit(1)).over(Window.partitionBy(*PRICE_KEY)))
    return (
        counted.where("_lines >= 2").groupBy(*PRICE_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("marginal_price").alias("prices"),
            F.countDistinct("region_name").alias("regions"),
        )
        .where("lines >= 2")
    )



# DuckDB statement of the cleaning rules, as CTEs following the current-feed CTEs.
# White space is Unicode white space plus the four separators 0x1c-0x1f.
_WS_RE2 = r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO_RE2 = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US_RE2 = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def _title_sql(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda w: CASE WHEN regexp_matches(w, '^\\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
    )


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')"


def _parse_time_sql(t: str) -> str:
    return f"""
    coalesce(
      CASE WHEN regexp_matches({t}, '{_ISO_RE2}') THEN try(make_timestamp(
        CAST({t}[1:4] AS BIGINT), CAST({t}[6:7] AS BIGINT), CAST({t}[9:10] AS BIGINT),
        CAST({t}[12:13] AS BIGINT), CAST({t}[15:16] AS BIGINT), CAST({t}[18:19] AS DOUBLE))) END,
      CASE WHEN regexp_matches({t}, '{_US_RE2}')
           AND CAST(regexp_extract({t}, '{_US_RE2}', 4) AS INT) BETWEEN 1 AND 12 THEN try(make_timestamp(
        CAST(regexp_extract({t}, '{_US_RE2}', 3) AS BIGINT),
        CAST(regexp_extract({t}, '{_US_RE2}', 1) AS BIGINT),
        CAST(regexp_extract({t}, '{_US_RE2}', 2) AS BIGINT),
        CAST(regexp_extract({t}, '{_US_RE2}', 4) AS BIGINT) % 12
          + CASE WHEN upper(regexp_extract({t}, '{_US_RE2}', 7)) = 'PM' THEN 12 ELSE 0 END,
        CAST(regexp_extract({t}, '{_US_RE2}', 5) AS BIGINT),
        CAST(regexp_extract({t}, '{_US_RE2}', 6) AS DOUBLE))) END
    )
"""


TYPED_LINES_SQL = f"""
stripped AS (
  SELECT *, {_strip_sql('time_interval')} AS t, {_strip_sql('marginal_price')} AS p FROM lines
),
typed AS (
  SELECT file_id, line_no, file_date, folder,
    {_parse_time_sql('t')} AS time_interval,
    CASE region_name WHEN 'CLUZ' THEN 'Luzon' WHEN 'CVIS' THEN 'Visayas' WHEN 'CMIN' THEN 'Mindanao'
      ELSE region_name END AS region_name,
    {_title_sql("CASE commodity_type WHEN 'Dr' THEN 'Dispatchable' WHEN 'Rd' THEN 'Regulating Down' WHEN 'Ru' THEN 'Regulating Up' WHEN 'Fr' THEN 'Contingency' ELSE commodity_type END")} AS commodity_type,
    {_title_sql('resource_type')} AS resource_type,
    {_strip_sql('resource_name')} AS resource_name,
    CASE WHEN regexp_matches(p, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$') THEN TRY_CAST(p AS DOUBLE) END AS marginal_price
  FROM stripped
),
valid AS (
  SELECT * FROM typed
  WHERE time_interval IS NOT NULL AND coalesce(resource_name, '') <> '' AND commodity_type IS NOT NULL
    AND marginal_price IS NOT NULL
),
clean AS (
  SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price,
    contains(upper(resource_name), '_BAT') AS is_battery, 'MKTOP' AS source,
    'https://market-data.example.org/reserve/clearing-prices/' AS source_url,
    '2026-01-05 23:00:00' AS ingested_at_utc, file_id, line_no, file_date, folder
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY time_interval, resource_name, commodity_type
    ORDER BY region_name ASC NULLS LAST, file_date, folder, line_no) = 1
)
"""

CLEAN_PRICES_SQL = """
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price,
  is_battery, source, source_url, ingested_at_utc
FROM clean
"""
