"""Status matching and status-count aggregates.

Statuses are compared case-insensitively after removing trailing spaces
(the operational table's collation) or surrounding white space (dashboard
keys). Unknown or null statuses never match, but still count in totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.functions.numbers import percent_half_up, sum_money
from campusflow.functions.text import strip

# The four enrollment statuses, as lower-case match keys.
ACTIVE, CANCELLED, SUSPENDED, GRADUATED = "ativo", "cancelado", "trancado", "formado"
STATUSES = [ACTIVE, CANCELLED, SUSPENDED, GRADUATED]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c: Column | str = "status_matricula") -> Column:
    """Lower-cased status with trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def stripped_status_key(c: Column | str = "status_matricula") -> Column:
    """Lower-cased status with surrounding white space removed."""
    return F.lower(strip(_col(c)))


def is_status(status: str, c: Column | str = "status_matricula", stripped: bool = False) -> Column:
    """True when the status matches ``status``; false (never null) otherwise."""
    key = stripped_status_key(c) if stripped else status_key(c)
    return F.coalesce(key == status, F.lit(False))


def status_flag(status: str, c: Column | str = "status_matricula", stripped: bool = False) -> Column:
    """1 when the status matches, else 0 (also for null and unknown)."""
    return is_status(status, c, stripped).cast("int")


def status_count_aggs(stripped: bool = False, names: dict[str, str] | None = None) -> list[Column]:
    """``count_if`` per status, named ativos, cancelados, trancados, formados."""
    names = names or {ACTIVE: "ativos", CANCELLED: "cancelados", SUSPENDED: "trancados", GRADUATED: "formados"}
    return [F.count_if(is_status(s, stripped=stripped)).alias(n) for s, n in names.items()]


def indicator_aggs(fee: str = "valor_mensalidade") -> list[Column]:
    """Total, the four status counts and fee revenue of a group."""
    return [F.count(F.lit(1)).alias("total_matriculas"), *status_count_aggs(), sum_money(fee).alias("receita_mensal")]


def rate_columns(total: str = "total_matriculas") -> list[Column]:
    """Completion and cancellation percentages of a group, half up."""
    return [
        percent_half_up("formados", total).alias("perc_conclusao"),
        percent_half_up("cancelados", total).alias("perc_cancelamento"),
    ]
