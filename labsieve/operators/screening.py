"""Screening: compare results with normal ranges and find abnormal patients.

Plan shape of the report at scale: one scan of the results sheet rows (the
``sheet = 'hard'`` filter and the column pruning reach the Parquet reader),
a broadcast join to the analyses catalogue (size checked), a two-phase
distinct count per patient whose map side collapses each patient to at most
one row per analysis before the shuffle (so a patient holding a third of all
rows costs nothing extra), then a join of the abnormal rows, a small fraction
of all rows, to the flagged patients and their contacts.  Adaptive execution
splits a skewed join partition and broadcasts the flagged side when it is
small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import utc_instant
from ..session import materialized
from .lookup import bounded_broadcast

# Conclusions written for abnormal results: high, low and positive.
HIGH = "Повышен"
LOW = "Понижен"
POSITIVE = "Положительный"

DEFAULT_MIN_ABNORMAL = 2

DECODED_COLUMNS = ("file_id", "source_row", "pat_code", "an_code", "val", "simpl",
                   "an_name", "conclusion")
REPORT_COLUMNS = ("phone", "patient_name", "an_name", "conclusion")


def attach_ranges(staged: DataFrame, analyses: DataFrame) -> DataFrame:
    """Each staged result with its analysis name and normal range.

    An exact, case-sensitive equi-join on ``an_code``; null or unknown codes
    drop.  The catalogue side is broadcast after a size check.
    """
    ranges = analyses.select("an_code", "an_name", "min_value", "max_value")
    return staged.join(bounded_broadcast(ranges), "an_code", "inner").select(
        *staged.columns, "an_name", "min_value", "max_value")


def classify_result(val: Column | str = "val", simpl: Column | str = "simpl",
                    low: Column | str = "min_value", high: Column | str = "max_value") -> Column:
    """'Положительный' for a positive flag, 'Повышен' above the upper bound,
    'Понижен' below the lower bound, else null.

    A value on a bound is normal, a null bound is open, and a null value or a
    negative flag gives null.  NaN must already be null (see nan_to_null).
    """
    v, s, lo, hi = (F.col(c) if isinstance(c, str) else c for c in (val, simpl, low, high))
    return (F.when(s == F.lit("Y"), F.lit(POSITIVE))
             .when(v > hi, F.lit(HIGH))
             .when(v < lo, F.lit(LOW)))


def decode_results(staged: DataFrame, analyses: DataFrame) -> DataFrame:
    """Staged results joined to the catalogue, with analysis name and conclusion."""
    ranged = attach_ranges(staged, analyses)
    return ranged.select(*staged.columns, "an_name",
                         classify_result().alias("conclusion"))


def filter_abnormal(decoded: DataFrame) -> DataFrame:
    """Decoded results outside the norm."""
    return decoded.where(F.col("conclusion").isNotNull())


def flag_patients(abnormal: DataFrame, min_abnormal: int = DEFAULT_MIN_ABNORMAL,
                  count_mode: str = "distinct") -> DataFrame:
    """Patients with at least ``min_abnormal`` abnormal analyses.

    ``count_mode='distinct'`` counts distinct analysis codes; ``'rows'`` counts
    abnormal rows, repeats included.  Both aggregate partially before the
    shuffle.
    """
    if count_mode == "distinct":
        # Abnormal rows carry catalogue codes only, so each set is bounded by
        # the catalogue; the sets are merged map-side before the shuffle.
        n = F.size(F.collect_set("an_code")).cast("bigint")
    elif count_mode == "rows":
        n = F.count(F.lit(1))
    else:
        raise ValueError(f"count_mode must be 'distinct' or 'rows', not {count_mode!r}")
    return (abnormal.groupBy("pat_code").agg(n.alias("n_abnormal"))
            .where(F.col("n_abnormal") >= F.lit(min_abnormal)))


def keep_flagged_rows(abnormal: DataFrame, flagged: DataFrame) -> DataFrame:
    """The abnormal rows of flagged patients, unchanged (a semi-join).

    The flagged patients are written first: adaptive execution splits the
    partition of a patient with very many rows only if both sides of the join
    come straight from a shuffle, not from an aggregation.
    """
    flagged = materialized(flagged.select("pat_code"))
    return abnormal.join(flagged, "pat_code", "left_semi").select(*abnormal.columns)


def attach_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows with patient name and phone; codes unknown to ``patients`` drop."""
    contacts = patients.select("pat_code", "patient_name", "phone")
    return df.join(contacts, "pat_code", "inner").select(*df.columns, "patient_name", "phone")


def materialized_abnormal(decoded: DataFrame) -> DataFrame:
    """The abnormal rows (patient, analysis, name, conclusion), written once to
    the shared folder.

    Flags and report rows both need these rows; reading them back means
    the input is scanned and typed once, and only the
    abnormal share of it, in four narrow columns, is read twice.  This
    also cuts the lineage, so a lost executor does not send the
    job back to the raw input.
    """
    return materialized(filter_abnormal(decoded).select("pat_code", "an_code", "an_name", "conclusion"))


def abnormal_report(decoded: DataFrame, patients: DataFrame,
                    min_abnormal: int = DEFAULT_MIN_ABNORMAL,
                    count_mode: str = "distinct", reuse_abnormal: bool = True) -> DataFrame:
    """Each abnormal result of each flagged, registered patient.

    Columns phone, patient_name, an_name, conclusion; repeated results stay.
    The flagged set is joined with the patient contacts first (both one row
    per patient), so the abnormal rows take part in a single join.  The abnormal
    rows are materialised first (see ``materialized_abnormal``); without
    ``reuse_abnormal`` they are derived twice from the input, which pays only where that is quick to read.
    """
    abnormal = (materialized_abnormal(decoded) if reuse_abnormal else
                filter_abnormal(decoded).select("pat_code", "an_code", "an_name", "conclusion"))
    flagged = flag_patients(abnormal, min_abnormal, count_mode)
    contacts = flagged.join(patients.select("pat_code", "patient_name", "phone"), "pat_code", "inner")
    # Written first, so that the rows of a very frequent patient can be split (see keep_flagged_rows).
    return abnormal.join(materialized(contacts), "pat_code", "inner").select(*REPORT_COLUMNS)


def patient_abnormal_counts(decoded: DataFrame) -> DataFrame:
    """Per patient: decoded results, abnormal rows and distinct abnormal analyses."""
    abnormal = F.col("conclusion").isNotNull()
    return decoded.groupBy("pat_code").agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(abnormal, F.lit(1))).alias("abnormal_rows"),
        F.size(F.collect_set(F.when(abnormal, F.col("an_code")))).cast("bigint")
        .alias("abnormal_analyses"),
    )


def top_abnormal_patients(counts: DataFrame, patients: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` registered patients with the most distinct abnormal analyses.

    Ties are broken by abnormal rows, then patient code, so the order is
    total.  Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n
    followed by a merge of at most n rows per partition.
    """
    top = (counts.where(F.col("abnormal_analyses") >= 1)
           .join(patients.select("pat_code", "patient_name"), "pat_code", "inner")
           .orderBy(F.col("abnormal_analyses").desc(), F.col("abnormal_rows").desc(),
                    F.col("pat_code").asc())
           .limit(n))
    # The n rows above sit in one partition; numbering them is a local step.
    rank = F.row_number().over(Window.orderBy(
        F.col("abnormal_analyses").desc(), F.col("abnormal_rows").desc(), F.col("pat_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "pat_code", "patient_name",
                      "abnormal_analyses", "abnormal_rows")


def flagged_patient_contacts(abnormal: DataFrame, patients: DataFrame,
                             min_abnormal: int = DEFAULT_MIN_ABNORMAL) -> DataFrame:
    """A call list: one row per flagged registered patient with the sorted,
    distinct names of their abnormal analyses."""
    per_patient = (abnormal.groupBy("pat_code")
                   .agg(F.size(F.collect_set("an_code")).cast("bigint").alias("n_abnormal"),
                        F.array_sort(F.collect_set("an_name")).alias("analyses"))
                   .where(F.col("n_abnormal") >= F.lit(min_abnormal)))
    return per_patient.join(patients.select("pat_code", "patient_name", "phone"), "pat_code",
                            "inner").select("pat_code", "patient_name", "phone", "n_abnormal",
                                            "analyses")


def threshold_sweep(decoded: DataFrame, patients: DataFrame, thresholds=(1, 2, 3, 4, 5)) -> DataFrame:
    """Patients and report rows each threshold would select, in one pass.

    Per registered patient, the distinct abnormal analyses and abnormal rows
    are counted once; one global aggregate then holds a conditional count and
    sum per threshold, so no threshold re-reads the results.
    """
    abnormal = filter_abnormal(decoded)
    per_patient = (abnormal.groupBy("pat_code")
                   .agg(F.size(F.collect_set("an_code")).alias("n_codes"),
                        F.count(F.lit(1)).alias("n_rows"))
                   .join(patients.select("pat_code"), "pat_code", "left_semi"))
    ks = [int(k) for k in thresholds]
    aggs = []
    for k in ks:
        selected = F.col("n_codes") >= F.lit(k)
        aggs.append(F.count(F.when(selected, F.lit(1))).alias(f"p{k}"))
        aggs.append(F.coalesce(F.sum(F.when(selected, F.col("n_rows"))), F.lit(0)).alias(f"r{k}"))
    totals = per_patient.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).cast("int").alias("k"), F.col(f"p{k}").cast("bigint").alias("patients"),
                 F.col(f"r{k}").cast("bigint").alias("report_rows")) for k in ks]))
    return totals.select(rows.alias("t")).select("t.k", "t.patients", "t.report_rows")


def _pair_counts(batches):
    """Per Arrow batch of patient code sets, the patients holding each pair.

    Each batch is turned into a patients-by-codes indicator matrix; its Gram
    matrix counts, for every pair of codes, the patients holding both.  Only
    the non-zero upper triangle leaves the task, so what is shuffled is
    bounded by the square of the catalogue size, whatever the patient count.
    """
    import numpy as np
    import pandas as pd

    for pdf in batches:
        sets = pdf["codes"]
        if len(sets) == 0:
            continue
        lengths = sets.map(len).to_numpy()
        flat = np.concatenate([np.asarray(s, dtype=object) for s in sets]) if lengths.sum() else []
        if len(flat) == 0:
            continue
        codes, idx = np.unique(np.asarray(flat, dtype=object).astype(str), return_inverse=True)
        rows = np.repeat(np.arange(len(sets)), lengths)
        m = np.zeros((len(sets), len(codes)), dtype=np.int64)
        m[rows, idx] = 1
        gram = m.T @ m
        a, b = np.triu_indices(len(codes), k=1)
        keep = gram[a, b] > 0
        yield pd.DataFrame({"an_code_a": codes[a[keep]], "an_code_b": codes[b[keep]],
                            "patients": gram[a, b][keep]})


def co_abnormal_pairs(abnormal: DataFrame) -> DataFrame:
    """For every pair of analysis codes (a < b), the patients abnormal in both.

    Each patient's abnormal codes are gathered into one set (bounded by the
    catalogue, merged map-side); pair counts are then formed per batch of
    patients as a matrix product instead of listing every pair of every
    patient, and summed across batches.  Codes are ordered by code point,
    which for UTF-8 is also the binary order.
    """
    sets = abnormal.groupBy("pat_code").agg(F.array_sort(F.collect_set("an_code")).alias("codes"))
    pairs = sets.where(F.size("codes") >= 2).select("codes").mapInPandas(
        _pair_counts, "an_code_a string, an_code_b string, patients long")
    return pairs.groupBy("an_code_a", "an_code_b").agg(F.sum("patients").alias("patients"))


def newly_flagged_patients(abnormal: DataFrame, intake_files: DataFrame, cutoff: str,
                           min_abnormal: int = DEFAULT_MIN_ABNORMAL) -> DataFrame:
    """Patients flagged over all rows but not over rows received before ``cutoff``.

    One aggregation computes both counts: each abnormal row carries whether
    its delivery arrived before the cutoff.
    """
    early_files = intake_files.where(F.col("received_at") < utc_instant(cutoff)) \
        .select("file_id", F.lit(True).alias("early"))
    rows = abnormal.select("file_id", "pat_code", "an_code").join(early_files, "file_id", "left")
    counts = rows.groupBy("pat_code").agg(
        F.size(F.collect_set(F.when(F.col("early"), F.col("an_code")))).cast("bigint").alias("n_before"),
        F.size(F.collect_set("an_code")).cast("bigint").alias("n_after"))
    return counts.where((F.col("n_after") >= min_abnormal) & (F.col("n_before") < min_abnormal))
