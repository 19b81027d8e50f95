"""Column expressions that read raw result cells.

Every cell of a result sheet arrives as text.  These helpers turn that text
into typed values with built-in Spark expressions only, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet readers treat as a missing value (the default
# NA strings of the common Python spreadsheet reader), compared exactly.
MISSING_TEXTS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Value tokens meaning a negative qualitative result, matched exactly.
NEGATIVE_TOKENS = ("Отриц.", "Отр", "-")
# Value tokens meaning a positive qualitative result, matched exactly.
POSITIVE_TOKENS = ("Положительно", "Положит.", "+")

# Flags written to the simpl column.
NEGATIVE_FLAG = "N"
POSITIVE_FLAG = "Y"

# A plain decimal number: optional spaces and sign, digits with an optional
# point, an optional exponent.  Forms such as '1d', '0x1p3', 'inf' or '1_000'
# that a bare cast would accept do not match.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Digits before the point beyond which a number with an exponent fits no BIGINT.
MOST_PLACES = 10_000

# Texts that stand for a floating-point NaN.
NAN_TEXTS = ("NaN", "nan", "-NaN", "-nan")

# Error codes of rows whose cells cannot be read.
BAD_PATIENT_CODE = "bad_patient_code"
BAD_VALUE = "bad_value"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(cell: Column | str) -> Column:
    """True when the cell is null or one of the missing-value texts."""
    c = _col(cell)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def null_if_missing(cell: Column | str) -> Column:
    """The cell text unchanged, or null when it is a missing-value text."""
    c = _col(cell)
    return F.when(~c.isin(*MISSING_TEXTS), c)


def match_tokens(cell: Column | str, tokens) -> Column:
    """Exact, case-sensitive, untrimmed membership; never null."""
    return F.coalesce(_col(cell).isin(*tokens), F.lit(False))


def classify_tokens(cell: Column | str, vocabulary=None) -> Column:
    """Label of the first token set the cell matches, else null.

    ``vocabulary`` is an ordered sequence of (label, tokens) pairs; by default
    negative tokens give 'N' and positive tokens give 'Y'.
    """
    if vocabulary is None:
        vocabulary = ((NEGATIVE_FLAG, NEGATIVE_TOKENS), (POSITIVE_FLAG, POSITIVE_TOKENS))
    expr = None
    for label, tokens in vocabulary:
        cond = match_tokens(cell, tokens)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def mask_tokens(cell: Column | str, flag: Column | str) -> Column:
    """Null where a token was recognised (flag set), else the cell as given."""
    return F.when(_col(flag).isNull(), _col(cell))


def is_number_text(cell: Column | str) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    return _col(cell).rlike(NUMBER_PATTERN)


def cast_measure(cell: Column | str) -> tuple[Column, Column]:
    """(val, bad) for masked value text.

    Null text gives (null, false); a plain decimal number gives its nearest
    double; any other text gives (null, true).
    """
    c = _col(cell)
    number = is_number_text(c)
    val = F.when(number, F.trim(c).try_cast("double"))
    bad = c.isNotNull() & val.isNull()
    return val, bad


def cast_key(cell: Column | str) -> tuple[Column, Column]:
    """(pat_code, bad) for patient code text.

    The number is truncated toward zero and must fit a BIGINT.  Only its digits
    before the point are read, never a rounded number, so codes stay exact to
    the last digit however long the fraction is.
    """
    c = _col(cell)
    whole = F.substring_index(F.trim(c), ".", 1)
    plain = F.coalesce(whole.try_cast("bigint"), F.when(F.trim(whole).isin("", "+", "-"), F.lit(0)))
    # As a lambda, the rare exponent form stays out of the code generated for every row.
    moved = F.get(F.transform(F.array(c), _whole_of_exponent_form), 0)
    code = F.when(is_number_text(c), F.when(c.contains("e") | c.contains("E"), moved).otherwise(plain))
    return code, code.isNull()


def _whole_of_exponent_form(c: Column) -> Column:
    """The whole part of a number with an exponent, by moving the point in its text."""
    parts = r"([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)"
    sign, before, after, power = (F.regexp_extract(c, parts, i) for i in range(1, 5))
    digits = F.concat(before, after)
    places = F.length(before) + F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), -MOST_PLACES).otherwise(MOST_PLACES))
    moved = F.rpad(F.substring(digits, F.lit(1), places), places, "0")
    return (F.when((places <= 0) | ~digits.rlike("[1-9]"), F.lit(0).cast("bigint"))
             .when(places < MOST_PLACES, F.concat(sign, moved).try_cast("bigint")))


def nan_to_null(x: Column | str) -> Column:
    """A floating-point column with every NaN turned into SQL null."""
    c = _col(x)
    return F.when(~F.isnan(c), c)


def nan_from_text(cell: Column | str) -> Column:
    """NaN for NaN texts, the number for number texts, else null."""
    c = _col(cell)
    return (F.when(c.isin(*NAN_TEXTS), F.lit(float("nan")))
             .when(is_number_text(c), F.trim(c).try_cast("double")))
