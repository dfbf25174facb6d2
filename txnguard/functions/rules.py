"""Rule predicates of the quality gate and the ordered reason they produce.

Rules see cleaned text. Each predicate is a plain Column expression; the first
failing rule wins, and code and message come from one CASE chain over a struct,
so every predicate is written once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schema as S
from txnguard.functions.normalize import as_text

# Hyphenated 8-4-4-4-12 hexadecimal, either case; nothing before or after.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# Year, month, day, time and zone ('Z' or an offset), each optional after the first.
EVENT_TIME_PATTERN = (
    r"^\s*[0-9]{4,6}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ](?:[0-9]{1,2}:[0-9:.]*)?\s*"
    r"(?:Z|[+-][0-9]{1,2}(?::?[0-9]{2}){0,2})?)?)?)?\s*\z"
)
# ASCII digits, a point and exactly two digits.
AMOUNT_PATTERN = r"^[0-9]+\.[0-9]{2}\z"


def is_missing(c: Column) -> Column:
    """NULL, or empty after trimming spaces. Never NULL itself."""
    return c.isNull() | (F.trim(as_text(c)) == F.lit(""))


def first_missing_field(columns=S.REQUIRED_FIELDS) -> Column:
    """Name of the first required field that is missing, else NULL."""
    return F.coalesce(*[F.when(is_missing(F.col(name)), F.lit(name)) for name in columns])


def id_ok(c: Column) -> Column:
    """Whole value is a hyphenated hexadecimal UUID; NULL gives false."""
    return F.coalesce(as_text(c).rlike(UUID_PATTERN), F.lit(False))


def ts_value(c: Column) -> Column:
    """Instant of event-time text that starts with a year, by the standard SQL cast.

    The cast alone would read a bare time of day as today's, and zone names.
    """
    text = as_text(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast(T.TimestampType()))


def ts_ok(c: Column) -> Column:
    return ts_value(c).isNotNull()


def amount_value(c: Column, precision: int = S.AMOUNT_PRECISION) -> Column:
    """Exact decimal value of a plain two-decimal amount that fits, else NULL."""
    text = as_text(c)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(T.DecimalType(precision, S.AMOUNT_SCALE)))


def amount_ok(c: Column, precision: int = S.AMOUNT_PRECISION) -> Column:
    return amount_value(c, precision).isNotNull()


def in_domain(c: Column, values) -> Column:
    """Exact membership in a list of allowed values; NULL gives false."""
    return F.coalesce(c.isin(*values), F.lit(False))


#: Allowed values by field.
ALLOWED = {"event_type": S.EVENT_TYPES, "source": S.SOURCES, "status": S.STATUSES}


def changed_lists(add: dict[str, list[str]] | None = None, remove: dict[str, list[str]] | None = None) -> dict[str, tuple[str, ...]]:
    """The allowed values after a change. Values given are cleaned as the data is: trimmed and case-folded."""
    out = {}
    for field, values in ALLOWED.items():
        fold = str.upper if field == "status" else str.lower
        gone, new = ({fold(v.strip(" ")) for v in (change or {}).get(field, [])} for change in (remove, add))
        out[field] = tuple(v for v in dict.fromkeys([*values, *sorted(new)]) if v not in gone)
    return out


def type_ok(c: Column) -> Column:
    return in_domain(c, S.EVENT_TYPES)


def source_ok(c: Column) -> Column:
    return in_domain(c, S.SOURCES)


def status_ok(c: Column) -> Column:
    return in_domain(c, S.STATUSES)


def _invalid(field: str) -> Column:
    return F.concat(F.lit(f"invalid {field}: "), as_text(F.col(field)))


def row_rules(precision: int = S.AMOUNT_PRECISION, allowed: dict[str, tuple[str, ...]] | None = None):
    """The seven per-row rules in priority order as (code, failed, detail) triples.

    They read the cleaned columns ``event_id`` ... ``status`` of the frame. ``allowed``
    replaces the lists of allowed values (see ``changed_lists``).
    """
    lists = allowed or ALLOWED
    missing = first_missing_field()
    col = F.col
    return [
        (S.MISSING_REQUIRED_FIELD, missing.isNotNull(), F.concat(F.lit("missing field: "), missing)),
        (S.INVALID_EVENT_ID, ~id_ok(col("event_id")), _invalid("event_id")),
        (S.INVALID_EVENT_TS, ~ts_ok(col("event_ts")), _invalid("event_ts")),
        (S.INVALID_AMOUNT, ~amount_ok(col("amount"), precision), _invalid("amount")),
        (S.INVALID_EVENT_TYPE, ~in_domain(col("event_type"), lists["event_type"]), _invalid("event_type")),
        (S.INVALID_SOURCE, ~in_domain(col("source"), lists["source"]), _invalid("source")),
        (S.INVALID_STATUS, ~in_domain(col("status"), lists["status"]), _invalid("status")),
    ]


def duplicate_rule(is_duplicate: Column):
    return (
        S.DUPLICATE_EVENT_ID,
        is_duplicate,
        F.concat(F.lit("duplicate event_id: "), as_text(F.col("event_id"))),
    )


def first_reason(rules) -> Column:
    """Struct (code, detail) of the first failing rule, or NULL when all pass."""
    chain = None
    for code, failed, detail in rules:
        value = F.struct(F.lit(code).alias("code"), detail.alias("detail"))
        chain = F.when(failed, value) if chain is None else chain.when(failed, value)
    return chain
