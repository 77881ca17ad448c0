"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, as accepted in ``MON-yy`` month keys.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Service level -> z value, a step table (not a quantile function): the first threshold met wins.
Z_STEPS = [(0.999, 3.09), (0.995, 2.58), (0.99, 2.33), (0.975, 1.96), (0.95, 1.65), (0.90, 1.28)]
Z_OTHERWISE = 1.04

# Label of each inventory column in audit text, in print order.
AUDIT_LABELS = [
    ("Product ID", "product_id"),
    ("Location ID", "location_id"),
    ("Current Stock", "current_stock"),
    ("Reorder Level", "reorder_level"),
    ("Max Stock Level", "max_stock_level"),
    ("Safety Stock", "safety_stock"),
    ("Last Movement", "last_movement"),
    ("Unit Cost", "unit_cost"),
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only spaces (Oracle treats '' as NULL)."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def z_value(service_level: float | None) -> float:
    """z for a service level, folded to a literal once per plan."""
    if service_level is None:
        return Z_OTHERWISE
    for threshold, z in Z_STEPS:
        if service_level >= threshold:
            return z
    return Z_OTHERWISE


def tolerant_ceil(x: Column, tolerance: float = 1e-9) -> Column:
    """ceil(x), where a value within ``tolerance`` of an integer counts as that integer."""
    nearest = F.round(x, 0)
    return F.when(F.abs(x - nearest) <= F.lit(tolerance), nearest).otherwise(F.ceil(x)).cast("bigint")


def month_key(c: str | Column) -> Column:
    """Normalise a month written ``MM/yyyy``, ``yyyy-MM`` or ``MON-yy`` (any case, yy = 20yy) to ``yyyy-MM``.

    Anything else, or a month number outside 01..12, gives NULL.
    """
    t = F.upper(F.trim(col(c)))
    slash = t.rlike(r"^[0-9]{2}/[0-9]{4}$")
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}$")
    named = t.rlike(r"^[A-Z]{3}-[0-9]{2}$")
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    named_month = F.array_position(names, F.substring(t, 1, 3))
    year = (F.when(slash, F.substring(t, 4, 4))
            .when(iso, F.substring(t, 1, 4))
            .when(named, F.concat(F.lit("20"), F.substring(t, 5, 2))))
    month = (F.when(slash, F.substring(t, 1, 2).cast("int"))
             .when(iso, F.substring(t, 6, 2).cast("int"))
             .when(named, named_month.cast("int")))
    valid = month.between(1, 12)
    return F.when(valid, F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0")))


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` plus the number zero-padded to at least ``width`` digits (never truncated)."""
    digits = number.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0")))


def id_suffix(c: str | Column, prefix: str) -> Column:
    """Numeric suffix of an id written ``prefix`` + digits, else NULL."""
    return F.when(col(c).startswith(prefix),
                  F.regexp_extract(col(c), "^" + prefix.replace("-", r"\-") + r"([0-9]+)$", 1)).try_cast("bigint")


def row_text(prefix: str = "", overrides: dict[str, Column] | None = None) -> Column:
    """Audit text of an inventory row: ``Label=value`` pairs joined by ``, ``; NULL prints as empty.

    Integers print as plain digits, the movement time as ``yyyy-MM-dd`` and cost with two decimals.
    Columns are read as ``prefix + name``, except those given in ``overrides``.
    """
    overrides = overrides or {}
    parts = []
    for label, name in AUDIT_LABELS:
        c = overrides.get(name, F.col(prefix + name))
        if name == "last_movement":
            text = F.date_format(c, "yyyy-MM-dd")
        elif name == "unit_cost":
            text = c.cast("decimal(10,2)").cast("string")
        else:
            text = c.cast("string")
        parts.append(F.concat(F.lit(label + "="), F.coalesce(text, F.lit(""))))
    return F.concat_ws(", ", *parts)


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later``."""
    return F.datediff(F.to_date(later), F.to_date(earlier))
