"""From raw sheet rows to typed staged results.

A delivered workbook is decoded into one row per sheet row with text cells
(``sheet_rows``).  The operators here select the results sheet, map
missing-value texts to null, and split the mixed value cell into a number
(``val``) and a qualitative flag (``simpl``).  All of it is one narrow
projection per row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells

RESULTS_SHEET = "hard"

# Header names of a results sheet and the short codes they are renamed to.
HEADER_CODES = {"patient_code": "pat_code", "analysis": "an_code", "result_value": "val"}

# How collection sites head the three result columns in their workbooks.
SITE_HEADERS = {"patient_code": "Код пациента", "analysis": "Анализ", "result_value": "Значение"}

# Cell columns of a results sheet, in sheet order.
CELL_COLUMNS = ("patient_code", "analysis", "result_value", "remark")

STAGED_COLUMNS = ("file_id", "source_row", "pat_code", "an_code", "val", "simpl")
NORMALIZED_COLUMNS = STAGED_COLUMNS + ("error",)


def sheet_rows_of(rows: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Rows of one sheet, matched exactly by name ('Hard' is not 'hard')."""
    return rows.where(F.col("sheet") == F.lit(sheet))


def read_workbooks(rows: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """The named sheet of every workbook, missing-value texts as null.

    Input is decoded sheet rows (one per row below the header, cells as text).
    Workbooks without the sheet contribute nothing; repeated rows are kept.
    """
    present = [c for c in CELL_COLUMNS if c in rows.columns]
    return sheet_rows_of(rows, sheet).select(
        "file_id", "source_file", "source_row",
        *[cells.null_if_missing(c).alias(c) for c in present],
    )


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns; mapping entries whose source name is absent are ignored."""
    mapping = HEADER_CODES if mapping is None else mapping
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def add_null_column(df: DataFrame, name: str = "simpl", dtype: str = "string",
                    after: str | None = "val") -> DataFrame:
    """Append an all-null column, placed after ``after`` when that column exists."""
    new = F.lit(None).cast(dtype).alias(name)
    if after is None or after not in df.columns:
        return df.select("*", new)
    cols: list[Column | str] = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(new)
    return df.select(*cols)


def token_flags(df: DataFrame, cell: str = "result_value") -> DataFrame:
    """Adds is_negative and is_positive: exact membership in each token set."""
    return df.withColumns({
        "is_negative": cells.match_tokens(cell, cells.NEGATIVE_TOKENS),
        "is_positive": cells.match_tokens(cell, cells.POSITIVE_TOKENS),
    })


def cell_error(pat_bad: Column, value_bad: Column) -> Column:
    """The row's error code: an unreadable patient code wins over a bad value."""
    return (F.when(pat_bad, F.lit(cells.BAD_PATIENT_CODE))
             .when(value_bad, F.lit(cells.BAD_VALUE)))


def normalize_cells(rows: DataFrame, patient: str = "patient_code",
                    analysis: str = "analysis", value: str = "result_value",
                    keep: tuple[str, ...] = ("file_id", "source_row")) -> DataFrame:
    """Type the three result cells of each row.

    ``pat_code`` is the patient cell truncated toward zero (null and error
    'bad_patient_code' when unreadable); ``an_code`` is the analysis cell, null
    when missing; a value token gives ``simpl`` 'N' or 'Y' with a null ``val``;
    a number gives ``val``; a missing value gives both null; any other value
    text gives error 'bad_value' and both null.  The flag is taken from the
    cell before the value is masked.
    """
    v = F.col(value)
    value_missing = cells.is_missing(v)
    simpl = cells.classify_tokens(v)
    masked = F.when(~value_missing, cells.mask_tokens(v, simpl))
    val, _ = cells.cast_measure(masked)
    pat_code, _ = cells.cast_key(cells.null_if_missing(patient))
    # The error follows from the typed columns, so that no cell is read twice for it.
    typed = rows.select(
        *keep,
        pat_code.alias("pat_code"),
        cells.null_if_missing(analysis).alias("an_code"),
        val.alias("val"),
        simpl.alias("simpl"),
        value_missing.alias("_value_missing"),
    )
    value_bad = ~F.col("_value_missing") & F.col("simpl").isNull() & F.col("val").isNull()
    return typed.select(*keep, "pat_code", "an_code", "val", "simpl",
                        cell_error(F.col("pat_code").isNull(), value_bad).alias("error"))


def normalize_results(rows: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Typed results of the results sheet of every workbook, one per row.

    Rows whose cells cannot be read are kept and marked in ``error``; repeated
    rows stay repeated.
    """
    return normalize_cells(sheet_rows_of(rows, sheet))


def staged_rows(rows: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """The readable results (error is null), in the staged-table layout."""
    return normalize_results(rows, sheet).where(F.col("error").isNull()).select(*STAGED_COLUMNS)


def quarantined_rows(rows: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Rows whose cells cannot be read, with every normalised column and the source file."""
    return normalize_cells(sheet_rows_of(rows, sheet),
                           keep=("file_id", "source_file", "source_row")
                           ).where(F.col("error").isNotNull())


def preview_rows(df: DataFrame, n: int = 5, order_by=("file_id", "source_row")) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every NaN in every floating-point column turned into SQL null.

    Spark orders NaN above every number, so a stray NaN would compare as
    high; this runs before values are compared or written.
    """
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(*[cells.nan_to_null(c).alias(c) if c in floats else F.col(c) for c in df.columns])
