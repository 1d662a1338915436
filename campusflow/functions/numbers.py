"""Numeric column builders: fee parsing, bands and exact half-up percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.functions.text import strip

# A plain decimal number: optional sign, digits with at most one decimal
# point and at least one digit, optional exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Right-closed fee bands (low, high]: upper edges and labels.
FEE_BAND_EDGES = [500, 1000, 2000, 5000]
FEE_BAND_LABELS = ["Ate R$500", "R$501-1000", "R$1001-2000", "R$2001-5000", "Acima R$5000"]

# Right-closed tenure bands in months (low, high]: upper edges and labels.
TENURE_BAND_EDGES = [6, 12, 24, 48]
TENURE_BAND_LABELS = ["0-6 meses", "7-12 meses", "13-24 meses", "25-48 meses", "Mais de 48 meses"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text, white space stripped, is a plain decimal number."""
    return strip(_col(c)).rlike(_NUMBER)


def parse_fee(c: Column | str) -> Column:
    """Fee text as a double; null, blank, 'n/d', 'NaN', 'inf', decimal commas
    and anything else unreadable become 0.0. Negatives stay negative."""
    s = strip(_col(c))
    return F.coalesce(F.when(s.rlike(_NUMBER), s.try_cast("double")), F.lit(0.0))


def right_closed_band(value: Column | str, edges: list[float], labels: list[str]) -> Column:
    """Label of the band (low, high] holding ``value``; the first band starts
    above 0 and the last is open. Zero, negatives and null get no band."""
    v = _col(value)
    expr = F.when(v <= 0, F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v <= edge, label)
    return expr.when(v > edges[-1], labels[-1])


def fee_band(value: Column | str) -> Column:
    return right_closed_band(value, FEE_BAND_EDGES, FEE_BAND_LABELS)


def tenure_band(months: Column | str) -> Column:
    return right_closed_band(months, TENURE_BAND_EDGES, TENURE_BAND_LABELS)


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half away from zero to two decimals, exactly
    (integer arithmetic, no float or decimal-scale rounding); null when whole
    is 0 or null. ``whole`` must be a positive count; ``part`` any integer."""
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    num = F.abs(p) * 20000 + w
    den = w * 2
    # (num - num mod den) is a multiple of den, so the division is exact.
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(w > 0, F.signum(p) * hundredths / 100.0)


def sum_money(c: Column | str) -> Column:
    """Exact decimal sum of a decimal(10,2) column as decimal(20,2); null
    when every value is null."""
    return F.sum(_col(c)).cast("decimal(20,2)")
