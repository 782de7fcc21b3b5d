"""Column expressions used across the fleet analyses.

Everything here returns a ``Column`` made of built-in Spark expressions, so it
stays inside whole-stage code generation; there are no Python UDFs.

Rounding. Reported rates and means are rounded half away from zero to two
places *from the exact value*. Rounding a double (``F.round(avg(x), 2)``) is
not exact: the double nearest to 1.005 is slightly below it. ``round_ratio``
therefore works on the exact numerator and denominator with decimal integer
arithmetic and only converts the final, already rounded value to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` digits.

    Both arguments must hold exact integers (integral or decimal types without
    a fractional part). The result is a double, NULL when either side is NULL
    or the denominator is 0.
    """
    n = _col(numerator).cast(_EXACT)
    d = _col(denominator).cast(_EXACT)
    scale = 10**places
    sign = F.signum(n) * F.signum(d)
    top = F.abs(n) * F.lit(2 * scale).cast(_EXACT) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_EXACT)
    # floor(top / bottom), exactly: top - pmod(top, bottom) is a multiple of bottom.
    steps = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    rounded = (steps * sign.cast("long")).cast("double") / F.lit(float(scale))
    return F.when(d != 0, rounded)


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    return round_ratio(_col(part).cast(_EXACT) * F.lit(100).cast(_EXACT), whole, places)


def report_order(measure: str, key: str | list[str], descending: bool = True) -> list[Column]:
    """Sort keys for a ranked report: ``measure`` first (NULLs last when descending, first when
    ascending, as SQL orders them), then ``key`` ascending to break ties deterministically."""
    m = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_first()
    keys = [key] if isinstance(key, str) else list(key)
    return [m, *[F.col(k).asc_nulls_first() for k in keys]]


def delay_hours(actual: Column | str = "actual_duration_hrs", planned: Column | str = "planned_duration_hrs") -> Column:
    """Signed delay in hours, actual minus planned; NULL if either is NULL."""
    return (_col(actual) - _col(planned)).cast("int")


def is_delayed_flag(status: Column | str = "trip_status") -> Column:
    """``'Yes'`` when the status is exactly ``'Delayed'``, otherwise ``'No'`` (NULL included)."""
    return F.when(_col(status) == F.lit("Delayed"), F.lit("Yes")).otherwise(F.lit("No"))


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero and signed."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def fractional_hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a fraction (80 minutes is 4/3)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3_600_000_000.0)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (any Java ``\\s`` character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_label(c: Column | str) -> Column:
    """Trimmed, each space-separated word capitalised and the rest lower case."""
    return F.initcap(trim_space(c))


def capitalized_label(c: Column | str) -> Column:
    """Trimmed, first letter upper case and the rest lower case."""
    t = trim_space(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def upper_label(c: Column | str) -> Column:
    """Trimmed and upper case."""
    return F.upper(trim_space(c))
