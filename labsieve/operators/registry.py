"""Operators over the patient register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.phones import phone_digits


def patients_sharing_phone(patients: DataFrame) -> DataFrame:
    """Patients whose phone, formatting ignored, is shared with another patient.

    Numbers are counted with an aggregation (combined before the shuffle);
    only shared numbers are joined back to the patients.
    """
    numbered = patients.select("pat_code", phone_digits("phone").alias("phone_digits")) \
        .where(F.col("phone_digits").isNotNull())
    shared = (numbered.groupBy("phone_digits").agg(F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return numbered.join(shared, "phone_digits", "inner").select("pat_code", "phone_digits", "group_size")


def flagged_without_phone(flagged: DataFrame, patients: DataFrame) -> DataFrame:
    """Flagged registered patients whose phone gives no ten-digit number, so the
    call list cannot reach them."""
    contacts = patients.select("pat_code", "patient_name", "phone")
    return (flagged.join(contacts, "pat_code", "inner")
            .where(phone_digits("phone").isNull())
            .select("pat_code", "patient_name", "phone", "n_abnormal"))
