"""Column expressions for cleaning, binning and derived features.

Everything here returns a ``pyspark.sql.Column`` built from native Spark functions, so it stays
inside whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fmt(v: float) -> str:
    """Edge value as written in a label: 10 rather than 10.0."""
    return str(int(v)) if float(v).is_integer() else str(v)


def nan_to_null(c: ColumnOrName) -> Column:
    """A floating value with NaN turned into null, so NaN counts as missing like null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: ColumnOrName, floating: bool = False) -> Column:
    """True where the value is null, or NaN for a floating column; never null itself."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def truncate_to_long(c: ColumnOrName) -> Column:
    """Truncate toward zero to a whole number (29.5 -> 29, -0.5 -> 0); null and NaN give null."""
    return nan_to_null(c).cast("long")


def fill_constant(c: ColumnOrName, value: float) -> Column:
    """Replace null and NaN with one value."""
    return F.coalesce(nan_to_null(c), F.lit(float(value)))


def fill_by_group(
    c: ColumnOrName, group: ColumnOrName, values: Mapping[object, float], default: float
) -> Column:
    """Replace null and NaN with a value chosen by another column, or ``default``."""
    grp = _col(group)
    choice = None
    for key, value in values.items():
        cond = grp == F.lit(key)
        choice = F.when(cond, F.lit(float(value))) if choice is None else choice.when(cond, F.lit(float(value)))
    fill = F.lit(float(default)) if choice is None else choice.otherwise(F.lit(float(default)))
    return F.coalesce(nan_to_null(c), fill)


def cleaned_age(age: ColumnOrName, fill: float = 25.0) -> Column:
    """Age with null or NaN replaced by ``fill``, then truncated toward zero to a whole year."""
    return fill_constant(age, fill).cast("long")


def decade_group(c: ColumnOrName, top: int = 80) -> Column:
    """Left-closed decade label: ``0-9``, ``10-19``, ... and ``top-(top+9)`` for ``top`` and above.

    Null for a negative or missing value.
    """
    col = nan_to_null(c)
    lo = (F.floor(col / 10) * 10).cast("long")
    label = F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))
    return (
        F.when(col.isNull() | (col < 0), F.lit(None).cast("string"))
        .when(col >= top, F.lit(f"{top}-{top + 9}"))
        .otherwise(label)
    )


# Fare-per-person band edges (left-closed); the last band is open-ended.
FARE_BAND_EDGES: tuple[float, ...] = (0, 50, 100, 150, 300, 400)


def left_closed_band(c: ColumnOrName, edges: Sequence[float] = FARE_BAND_EDGES) -> Column:
    """Label ``lo-hi`` for ``lo <= x < hi`` and ``last+`` above the last edge; null below the first."""
    col = nan_to_null(c)
    expr = F.when(col.isNull() | (col < edges[0]), F.lit(None).cast("string"))
    for lo, hi in zip(edges[:-1], edges[1:]):
        expr = expr.when(col < hi, F.lit(f"{_fmt(lo)}-{_fmt(hi)}"))
    return expr.otherwise(F.lit(f"{_fmt(edges[-1])}+"))


def right_closed_bin(c: ColumnOrName, edges: Sequence[float]) -> Column:
    """Interval label ``(lo, hi]`` for ``lo < x <= hi``; null outside ``(edges[0], edges[-1]]``."""
    col = nan_to_null(c)
    expr = F.when(col.isNull() | (col <= edges[0]) | (col > edges[-1]), F.lit(None).cast("string"))
    for lo, hi in zip(edges[:-1], edges[1:]):
        expr = expr.when(col <= hi, F.lit(f"({_fmt(lo)}, {_fmt(hi)}]"))
    return expr


def right_closed_bin_labels(edges: Sequence[float]) -> list[str]:
    """The labels ``right_closed_bin`` can produce, in edge order."""
    return [f"({_fmt(lo)}, {_fmt(hi)}]" for lo, hi in zip(edges[:-1], edges[1:])]


def flag_at_most(c: ColumnOrName, limit: float) -> Column:
    """1 when the value is at most ``limit``, 0 otherwise, null when missing."""
    return (_col(c) <= F.lit(limit)).cast("long")


def company_label(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``Not Alone`` with one or more relatives aboard, otherwise ``Alone`` (null counts as alone)."""
    return F.when((_col(a) + _col(b)) >= 1, F.lit("Not Alone")).otherwise(F.lit("Alone"))


def family_size(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Relatives aboard, not counting the passenger."""
    return _col(a) + _col(b)


def per_person(total: ColumnOrName, relatives: ColumnOrName) -> Column:
    """A ticket amount split over the travelling party: ``total / (relatives + 1)``."""
    return F.try_divide(nan_to_null(total), _col(relatives) + F.lit(1))


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole``, unrounded; null when ``whole`` is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(part), _col(whole))


def replace_values(c: ColumnOrName, mapping: Mapping[object, object], result_type: str) -> Column:
    """Map listed values to new ones (exact match) and keep all others, cast to ``result_type``."""
    col = _col(c)
    expr = None
    for old, new in mapping.items():
        cond = col == F.lit(old)
        value = F.lit(new).cast(result_type)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    keep = col.cast(result_type)
    return keep if expr is None else expr.otherwise(keep)


def is_replaced(c: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """True where ``replace_values`` applied a mapping; false otherwise, including null."""
    return F.coalesce(_col(c).isin(list(mapping.keys())), F.lit(False))
