"""Result rows that strict reading drops for their spelling alone.

Cells are respelled as the strict rules want them and then read by those rules, so both readings can't drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from . import normalize as nz
from .deliveries import distinct_sheet_rows
from .lookup import bounded_broadcast
from .screening import DEFAULT_MIN_ABNORMAL, POSITIVE, classify_result, materialized

EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
RAW_CELLS = ("patient_code", "analysis", "result_value")


def _plain(cell: Column | str) -> Column:
    """The text in lower case, without white space of any kind around it."""
    return F.lower(F.regexp_replace(cell, EDGE_SPACE, ""))


def _one_of(text: Column, words) -> Column:
    return text.isin(*sorted({w.lower() for w in words}))


def _respelled(cell: str) -> Column:
    """A missing-value text as an empty one, and a decimal comma as a point."""
    text = _plain(cell)
    return F.when(_one_of(text, cells.MISSING_TEXTS), "").otherwise(F.replace(text, F.lit(","), F.lit(".")))


def recover_dropped_results(rows: DataFrame, analyses: DataFrame, sheet: str = nz.RESULTS_SHEET,
                            min_abnormal: int = DEFAULT_MIN_ABNORMAL) -> DataFrame:
    """Results that can be read if case, space around a cell, a decimal comma and
    analysis names instead of codes are allowed, each sheet row once.

    A cell that fits several analyses fits none, unless it is exactly the code of one.
    ``missed_patient`` marks patients who are flagged only if these results count, too.
    """
    catalogue = bounded_broadcast(analyses.select("an_code", "min_value", "max_value", F.lit(True).alias("_known")))
    read = nz.normalize_cells(nz.sheet_rows_of(rows, sheet), keep=("file_id", "source_row", *RAW_CELLS)).join(catalogue, "an_code", "left")
    kept = F.col("error").isNull() & F.col("_known").isNotNull()
    dropped = materialized(distinct_sheet_rows(read.where(~kept).select("file_id", "source_row", *RAW_CELLS)))

    spelled = analyses.select("an_code", F.explode(F.array("an_code", "an_name")).alias("_name")).select("an_code", _plain("_name").alias("_plain"))
    named = (spelled.where(F.col("_plain").isNotNull() & ~_one_of(F.col("_plain"), cells.MISSING_TEXTS))
             .groupBy("_plain").agg(F.min("an_code").alias("_named"), F.max("an_code").alias("_other")).where("_named = _other").drop("_other"))
    text = _plain("result_value")
    value = (F.when(_one_of(text, cells.NEGATIVE_TOKENS), cells.NEGATIVE_TOKENS[0])
              .when(_one_of(text, (*cells.POSITIVE_TOKENS, POSITIVE)), cells.POSITIVE_TOKENS[0]).otherwise(_respelled("result_value")))
    exact = bounded_broadcast(analyses.select(F.col("an_code").alias("_exact")))
    respelled = (dropped.join(exact, cells.null_if_missing("analysis") == F.col("_exact"), "left")
                 .join(bounded_broadcast(named), _plain("analysis") == F.col("_plain"), "left")
                 .select("file_id", "source_row", _respelled("patient_code").alias("patient_code"),
                         F.coalesce("_exact", "_named").alias("analysis"), value.alias("result_value")))
    found = (nz.normalize_cells(respelled).where("error IS NULL AND (val IS NOT NULL OR simpl IS NOT NULL)")
             .join(catalogue, "an_code").withColumn("conclusion", classify_result()).drop("error", "min_value", "max_value", "_known"))
    found = materialized(found)

    abnormal = found.where("conclusion IS NOT NULL").select("pat_code", "an_code")
    strict = (read.where(kept & classify_result().isNotNull()).select("pat_code", "an_code")
              .join(abnormal.select("pat_code").distinct(), "pat_code", "left_semi"))
    both = strict.withColumn("_strict", F.col("an_code")).unionByName(abnormal, allowMissingColumns=True)
    missed = (both.groupBy("pat_code").agg(F.size(F.collect_set("_strict")).alias("_now"), F.size(F.collect_set("an_code")).alias("_then"))
              .where((F.col("_now") < min_abnormal) & (F.col("_then") >= min_abnormal)).select("pat_code", F.lit(True).alias("_missed")))
    return found.join(materialized(missed), "pat_code", "left").select(
        *nz.STAGED_COLUMNS, "conclusion", F.coalesce("_missed", F.lit(False)).alias("missed_patient"))
