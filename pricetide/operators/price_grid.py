"""Loading a stored price grid whose header may be missing or in an older layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_name_py, normalize_names, unique_names_py
from ..functions.text import resource_key, strip_text
from ..settings import CLEAN_COLUMNS, LEGACY_COLUMNS, MAIN_REQUIRED, PUBLISHED_COLUMNS, RunSettings
from ..sources.grid import blank_row, grid_rows


class PriceGridError(ValueError):
    pass


# Width and column names of each headerless layout.
LAYOUTS = {
    "CLEAN": CLEAN_COLUMNS,
    "LEGACY": LEGACY_COLUMNS,
    "PUBLISHED": PUBLISHED_COLUMNS,
}


def layout_of(cells: Column, source_label: str) -> Column:
    """HEADER, CLEAN, LEGACY, PUBLISHED or ERROR for a tab's first row."""
    names = normalize_names(cells)
    is_header = F.forall(F.array(*[F.lit(c) for c in MAIN_REQUIRED]), lambda r: F.array_contains(names, r))
    c11 = F.lower(strip_text(F.get(cells, 10)))
    c12 = F.lower(strip_text(F.get(cells, 11)))
    legacy = (c11 == F.lit(source_label.lower())) & c12.startswith("http")
    width = F.size(cells)
    return (
        F.when(is_header, F.lit("HEADER"))
        .when(width == 10, F.lit("CLEAN"))
        .when((width == 13) & F.coalesce(legacy, F.lit(False)), F.lit("LEGACY"))
        .when(width == 13, F.lit("PUBLISHED"))
        .otherwise(F.lit("ERROR"))
    )


def first_row_per_tab(grid: DataFrame) -> DataFrame:
    first = Window.partitionBy("book", "tab_no").orderBy("row_no")
    return grid.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")


def repair_header(grid: DataFrame, settings: RunSettings) -> DataFrame:
    """Layout of every tab of the price workbook, decided by its first row."""
    book = grid.where(F.col("book") == settings.price_book)
    return first_row_per_tab(book).select(
        "book", "tab_no", "tab", layout_of(F.col("cells"), settings.source).alias("layout"), "cells"
    )


def fit_row_width(cells: Column, width: int) -> Column:
    """Cut to ``width`` cells, or pad at the end with empty text."""
    return F.slice(F.concat(cells, F.array_repeat(F.lit(""), width)), 1, width)


def fit_headerless_tabs(grid: DataFrame, settings: RunSettings) -> DataFrame:
    """Rows of headerless price tabs, each fitted to its layout's width."""
    layouts = repair_header(grid, settings).where(F.col("layout").isin(*LAYOUTS)).select("book", "tab_no", "layout")
    rows = grid.join(layouts, ["book", "tab_no"])
    width = F.when(F.col("layout") == "CLEAN", F.lit(10)).otherwise(F.lit(13))
    fitted = F.slice(F.concat("cells", F.array_repeat(F.lit(""), width)), F.lit(1), width)
    return rows.select("book", "tab_no", "row_no", fitted.alias("cells"))


def load_main(sheet_rows: DataFrame, settings: RunSettings, tab: str | None = None) -> DataFrame:
    """A stored price tab as named text columns plus its match key; no typing or dedup.

    The first row decides the layout. A header row names the columns (normalised and
    made unique); otherwise every row is data, fitted to the layout's width.
    """
    tab = tab or settings.price_tab
    grid = grid_rows(sheet_rows).where((F.col("book") == settings.price_book) & (F.col("tab") == tab))
    first = repair_header(grid, settings).first()
    if first is None:
        raise PriceGridError(f"price tab {tab!r} has no rows")
    layout = first["layout"]
    if layout == "ERROR":
        raise PriceGridError(f"price tab {tab!r}: first row of {len(first['cells'])} cells is neither a header nor a known layout")
    if layout == "HEADER":
        names = unique_names_py([normalize_name_py(c) for c in first["cells"]])
        header_row_no = grid.where(F.col("tab_no") == first["tab_no"]).agg(F.min("row_no")).first()[0]
        rows = grid.where(F.col("row_no") > header_row_no)
        cells = F.col("cells")
    else:
        names = list(LAYOUTS[layout])
        rows = grid
        cells = fit_row_width(F.col("cells"), len(names))
    fields = [F.coalesce(F.get(cells, i), F.lit("")).alias(n) for i, n in enumerate(names)]
    table = rows.where(~blank_row("cells")).select("row_no", *fields)
    missing = [c for c in MAIN_REQUIRED if c not in names]
    if missing:
        raise PriceGridError(f"price tab {tab!r} lacks columns: {', '.join(missing)}")
    table = table.withColumn("resource_name", strip_text("resource_name"))
    return table.withColumn("resource_key", resource_key("resource_name"))
