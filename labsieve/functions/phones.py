"""Phone numbers compared without their formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country prefixes dropped from an 11-digit number.
TRUNK_PREFIXES = ("7", "8")


def phone_digits(phone: Column | str) -> Column:
    """The ten-digit national number of a phone, else null.

    Only ASCII digits are kept; an 11-digit number starting with 7 or 8 loses
    that digit.  Anything that does not leave exactly ten digits is null.
    """
    c = F.col(phone) if isinstance(phone, str) else phone
    digits = F.regexp_replace(c, "[^0-9]", "")
    national = F.when((F.length(digits) == 11) & F.substring(digits, 1, 1).isin(*TRUNK_PREFIXES),
                      F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) == 10, national)
