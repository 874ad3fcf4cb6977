"""Option expiry calendars as array expressions over a trading date.

Each rule maps (date, weekday w) to a list of expiry dates; holidays are not
skipped. The rules, by name:

- ``mwf``: date + k for k in 0..21 falling on Monday, Wednesday or Friday.
- ``index_live``: date + k for k in 0..20 falling on a weekday (index fund only).
- ``stock_live``: on a Friday the date and +7, +14, +21; otherwise the next three Fridays.
- ``three_fridays``: date + 4, 11, 18, only when the date is a Monday.
- ``two_weeks``: date + 0..4 and 7..11, only when the date is a Monday.
- ``index_backfill``: date + k for k in 0..4 and 7..14 falling on a weekday.
- ``ladder``: date + (4 - w) mod 7 and date + (11 - w) mod 14.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.numeric import col

RULES = ("mwf", "index_live", "stock_live", "three_fridays", "two_weeks", "index_backfill", "ladder")


def _offsets(d: Column, ks: Column) -> Column:
    return F.transform(ks, lambda k: F.date_add(d, k))


def _on_weekdays(dates: Column, days: tuple[int, ...]) -> Column:
    return F.filter(dates, lambda x: F.weekday(x).isin(*days))


def _lits(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rule_expiries(rule: str, date: Column | str, is_index: Column | None = None) -> Column:
    """array<date> of expiries for one rule; empty when the rule does not apply."""
    d = col(date)
    w = F.weekday(d)
    empty = F.array().cast("array<date>")
    if rule == "mwf":
        out = _on_weekdays(_offsets(d, F.sequence(F.lit(0), F.lit(21))), (0, 2, 4))
    elif rule == "index_live":
        out = _on_weekdays(_offsets(d, F.sequence(F.lit(0), F.lit(20))), (0, 1, 2, 3, 4))
        if is_index is not None:
            out = F.when(is_index, out).otherwise(empty)
    elif rule == "stock_live":
        first = F.when(w == 4, F.lit(0)).otherwise((F.lit(4) - w + 7) % 7)
        on_friday = _offsets(d, _lits([0, 7, 14, 21]))
        other = F.transform(_lits([0, 7, 14]), lambda k: F.date_add(d, first + k))
        out = F.when(w == 4, on_friday).otherwise(other)
    elif rule == "three_fridays":
        out = F.when(w == 0, _offsets(d, _lits([4, 11, 18]))).otherwise(empty)
    elif rule == "two_weeks":
        out = F.when(w == 0, _offsets(d, _lits([0, 1, 2, 3, 4, 7, 8, 9, 10, 11]))).otherwise(empty)
    elif rule == "index_backfill":
        out = _on_weekdays(_offsets(d, _lits([0, 1, 2, 3, 4, 7, 8, 9, 10, 11, 12, 13, 14])), (0, 1, 2, 3, 4))
    elif rule == "ladder":
        out = F.array(F.date_add(d, (F.lit(4) - w + 7) % 7), F.date_add(d, (F.lit(11) - w + 14) % 14))
    else:
        raise ValueError(f"unknown expiry rule {rule!r}; choose from {RULES}")
    return F.array_distinct(out)


def ladder_expiries(date: Column | str) -> tuple[Column, Column]:
    """(one-week, two-week) expiries used by the out-of-the-money ladder."""
    d = col(date)
    w = F.weekday(d)
    return F.date_add(d, (F.lit(4) - w + 7) % 7), F.date_add(d, (F.lit(11) - w + 14) % 14)
