"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code generation.  They keep
SQL's three-valued logic explicit: a rule evaluated on NULL yields NULL, and each caller decides
whether unknown passes (a CHECK) or fails (a WHERE).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table defaults of the device and account tables.
DEFAULT_DEVICE_NAME = "Device"
DEFAULT_POWERED_BY = False
DEFAULT_DESCRIPTION = ""
DEFAULT_DEVICES_LIMIT = 5
DEFAULT_USERS_COUNT_LIMIT = 5
DEFAULT_OWNER_ID = 1

# Declared text lengths (varchar sizes) and the unsigned small-integer range.
CHIP_LENGTH = 16
NAME_LENGTH = 20
DESCRIPTION_LENGTH = 100
EMAIL_LENGTH = 100
PHONE_LENGTH = 20
TINYINT_MIN, TINYINT_MAX = 0, 255

# Device types: 1 smart speaker, 2 smart light, 3 air controller.
DEVICE_TYPES = (1, 2, 3)

# Email suffixes that select the horizontal account shards, by shard name.
SHARD_SUFFIXES = (("ru", ".ru"), ("com", ".com"))

# Text of the delete audit line; the deleted device's name follows it.
DELETE_AUDIT_PREFIX = "Было удалено устройство с именем "


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(cond: Column) -> Column:
    """A WHERE-style test: unknown counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_false(cond: Column) -> Column:
    """A CHECK-style failure: only a definite false fails, unknown passes."""
    return F.coalesce(~cond, F.lit(False))


def is_named(name: str | Column) -> Column:
    """False only for the exact default name; NULL, 'DEVICE' and 'Device 4' all count as named."""
    return ~is_true(col(name) == F.lit(DEFAULT_DEVICE_NAME))


def longer_than(c: str | Column, n: int) -> Column:
    """Character (not byte) length above n; NULL for NULL input."""
    return F.char_length(col(c)) > F.lit(n)


def not_upper(c: str | Column) -> Column:
    """Case-sensitive test that a text differs from its upper-case form; NULL for NULL."""
    return col(c) != F.upper(col(c))


def outside(c: str | Column, lo: int, hi: int) -> Column:
    """NULL for NULL, so that a NULL limit breaks no range rule."""
    return ~col(c).between(lo, hi)


def not_in_range_or_null(c: str | Column, lo: int = TINYINT_MIN, hi: int = TINYINT_MAX) -> Column:
    """True when the value is NULL or outside [lo, hi]: a NOT NULL small-integer column."""
    return ~is_true(col(c).between(lo, hi))


def not_in_domain(c: str | Column, values) -> Column:
    """True when the value is NULL or not one of ``values`` (a NOT NULL column with a domain)."""
    return ~is_true(col(c).isin(*values))


def assigned(name: str, set_columns: str = "set_columns") -> Column:
    """Whether a change row assigns a column, judged from its list of assigned names."""
    return is_true(F.array_contains(F.col(set_columns), F.lit(name)))


def assigns_any(names, set_columns: str = "set_columns") -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | assigned(n, set_columns)
    return cond


def shard_of(email: str | Column) -> Column:
    """Shard name by exact email suffix, NULL when neither suffix fits."""
    out = None
    for name, suffix in SHARD_SUFFIXES:
        test = col(email).endswith(suffix)
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out


def auto_name(name: str | Column, device_id: str | Column) -> Column:
    """A name exactly equal to the default becomes 'Device <id>'; any other name stays."""
    return F.when(
        is_true(col(name) == F.lit(DEFAULT_DEVICE_NAME)),
        F.concat(F.lit(DEFAULT_DEVICE_NAME + " "), col(device_id).cast("string")),
    ).otherwise(col(name))


def delete_audit_message(name: str | Column) -> Column:
    """One audit line per deleted device; NULL when the name is NULL, as string '+' would give."""
    return F.concat(F.lit(DELETE_AUDIT_PREFIX), col(name))


def uuid4() -> Column:
    """A random version-4 identifier, 36 lower-case characters."""
    return F.expr("uuid()")


def sorted_violations(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules whose condition is definitely true."""
    return F.array_sort(
        F.filter(
            F.array(*[F.when(is_true(cond), F.lit(name)) for name, cond in rules]),
            lambda v: v.isNotNull(),
        )
    )


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule, in the given order, whose condition is definitely true."""
    out = None
    for name, cond in rules:
        out = (
            F.when(is_true(cond), F.lit(name))
            if out is None
            else out.when(is_true(cond), F.lit(name))
        )
    return out if out is not None else F.lit(None).cast("string")
