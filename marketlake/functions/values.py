"""Typed reads from parsed JSON (Spark ``VariantType``), all JVM-side.

Replies are parsed once with ``try_parse_json``; every field is then read
with ``try_variant_get`` and classified by ``schema_of_variant`` on the leaf,
which separates JSON numbers from numeric strings, booleans and nulls.  Each
reader returns the typed value and, where the feed's acceptance rules need
it, a flag saying the value was present but unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text accepted as a number when sent as a JSON string (sign, digits,
#: optional fraction and exponent; surrounding white space allowed).
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
#: Text accepted as an integer when sent as a JSON string.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def parse(body: Column) -> Column:
    """Parse a JSON text into a variant; invalid JSON gives SQL null."""
    return F.try_parse_json(body)


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as a variant (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a scalar variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID.

    Only call on values already known not to be large containers: the
    schema walk visits every nested value.
    """
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def is_json_null(v: Column) -> Column:
    """True when the value is absent or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_text(v: Column) -> Column:
    """Any non-null scalar as text (strings unquoted)."""
    return F.when(~is_json_null(v), F.try_variant_get(v, "$", "string"))


def as_string_only(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> tuple[Column, Column]:
    """(value, bad): numbers and numeric strings convert, null stays null.

    ``bad`` is true when the value is present but neither a number nor a
    numeric string (booleans, objects, ``"n/a"``).
    """
    text = F.try_variant_get(v, "$", "string")
    numeric_text = is_string(v) & text.rlike(NUMERIC_TEXT)
    value = (
        F.when(is_number(v), F.try_variant_get(v, "$", "double"))
        .when(numeric_text, F.trim(text).try_cast("double"))
    )
    bad = F.coalesce(~is_json_null(v) & ~is_number(v) & ~numeric_text, F.lit(False))
    return value, bad


def as_long(v: Column) -> tuple[Column, Column]:
    """(value, bad) for integer fields: integral numbers and digit strings."""
    t = json_type(v)
    text = F.try_variant_get(v, "$", "string")
    integral = (t == "BIGINT") | (t.startswith("DECIMAL") & t.endswith(",0)"))
    digit_text = is_string(v) & text.rlike(INTEGER_TEXT)
    value = (
        F.when(integral, F.try_variant_get(v, "$", "bigint"))
        .when(digit_text, F.trim(text).try_cast("bigint"))
    )
    bad = F.coalesce(~is_json_null(v) & ~integral & ~digit_text, F.lit(False))
    return value, bad


def as_boolean(v: Column) -> Column:
    """Only a JSON boolean counts; anything else is null."""
    return F.when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


#: Epoch milliseconds of the years 1 to 9999; other numbers are no time.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _instant(ms: Column, exact: Column, truncate: bool) -> Column:
    """Timestamp from milliseconds as a double and, where the number was whole, exactly."""
    fine = F.when(ms.between(FIRST_MS, LAST_MS), ms)
    micros = F.floor(fine).cast("bigint") * 1000 if truncate else F.round(fine * 1000).cast("bigint")
    whole = F.when(exact.between(FIRST_MS, LAST_MS), exact) * 1000
    return F.timestamp_micros(F.coalesce(whole, micros))


def as_epoch_ms(v: Column, truncate: bool = False) -> Column:
    """Timestamp from epoch milliseconds sent as a JSON number; else null.

    A numeric *string* is not a timestamp.  ``truncate`` drops fractions of a
    millisecond; otherwise they are kept to the microsecond.
    """
    ms = F.try_variant_get(v, "$", "double")
    exact = F.when(json_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    return F.when(is_number(v), _instant(ms, exact, truncate))


def as_array(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """True when the value is a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def level_struct(level: Column) -> tuple[Column, Column]:
    """Read one book level ``[price, amount, ...]``.

    Returns (struct<price, amount>, well_formed) where well formed means an
    array of at least two numbers or numeric strings; extra values are
    ignored.
    """
    arr = as_array(level)
    price, bad_p = as_double(F.get(arr, 0))
    amount, bad_a = as_double(F.get(arr, 1))
    ok = (
        arr.isNotNull()
        & (F.size(arr) >= 2)
        & price.isNotNull()
        & amount.isNotNull()
        & ~bad_p
        & ~bad_a
    )
    return F.struct(price.alias("price"), amount.alias("amount")), F.coalesce(ok, F.lit(False))


# -- staged reads ----------------------------------------------------------------
#
# A normalizer reads dozens of fields, and each rule asks for a field's type
# several times.  Written inline, that makes one projection far beyond the
# JVM's method-size limit for generated code.  ``FieldReader`` instead
# extracts every path once and classifies it once, in two narrow projections,
# and the rules then refer to those columns.


#: Number classes of a staged field: absent or null, JSON number, numeric text, anything else.
ABSENT, NUMBER, NUMERIC_STRING, OTHER = 0, 1, 2, 3


def number_class(v: Column, t: Column, s: Column) -> Column:
    number = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(ABSENT))
        .when(number, F.lit(NUMBER))
        .when((t == "STRING") & s.rlike(NUMERIC_TEXT), F.lit(NUMERIC_STRING))
        .otherwise(F.lit(OTHER))
    )


class Field:
    """A staged JSON value: variant ``v``, scalar type ``t``, text ``s``, number class ``c``."""

    def __init__(self, v: Column, t: Column | None, s: Column | None, c: Column | None = None):
        self.v, self.t, self.s, self.c = v, t, s, c

    def is_null(self) -> Column:
        return self.v.isNull() | (self.t == "VOID")

    def is_number(self) -> Column:
        return F.coalesce(self.t.isin("BIGINT", "DOUBLE", "FLOAT") | self.t.startswith("DECIMAL"), F.lit(False))

    def is_string(self) -> Column:
        return F.coalesce(self.t == "STRING", F.lit(False))

    def text(self) -> Column:
        """Any non-null scalar as text."""
        return F.when(~self.is_null(), self.s)

    def string_only(self) -> Column:
        return F.when(self.is_string(), self.s)

    def double(self) -> tuple[Column, Column]:
        """(value, bad) as in :func:`as_double`, from the staged number class."""
        value = F.when(self.c == NUMBER, F.try_variant_get(self.v, "$", "double")).when(
            self.c == NUMERIC_STRING, F.trim(self.s).try_cast("double")
        )
        return value, self.c == OTHER

    def long(self) -> Column:
        """Integral numbers and digit strings; anything else null."""
        integral = (self.t == "BIGINT") | (self.t.startswith("DECIMAL") & self.t.endswith(",0)"))
        digits = self.is_string() & self.s.rlike(INTEGER_TEXT)
        return F.when(integral, F.try_variant_get(self.v, "$", "bigint")).when(
            digits, F.trim(self.s).try_cast("bigint")
        )

    def boolean(self) -> Column:
        return F.when(self.t == "BOOLEAN", F.try_variant_get(self.v, "$", "boolean"))

    def epoch_ms(self, truncate: bool = False) -> Column:
        ms = F.try_variant_get(self.v, "$", "double")
        exact = F.when(self.t == "BIGINT", F.try_variant_get(self.v, "$", "bigint"))
        return F.when(self.is_number(), _instant(ms, exact, truncate))

    def is_epoch(self) -> Column:
        """A JSON number that is a time between the years 1 and 9999."""
        ms = F.try_variant_get(self.v, "$", "double")
        return F.coalesce(self.is_number() & ms.between(FIRST_MS, LAST_MS), F.lit(False))


class FieldReader:
    """Collects the JSON paths a normalizer reads and stages them."""

    def __init__(self, base: str = "e"):
        self.base = base
        self.paths: dict[tuple[str, bool], int] = {}

    def __call__(self, path: str, scalar: bool = True) -> Field:
        key = (path, scalar)
        if key not in self.paths:
            self.paths[key] = len(self.paths)
        i = self.paths[key]
        if scalar:
            return Field(F.col(f"_v{i}"), F.col(f"_t{i}"), F.col(f"_s{i}"), F.col(f"_c{i}"))
        return Field(F.col(f"_v{i}"), None, None)

    def stage(self, df):
        base = F.col(self.base)
        df = df.select("*", *[field(base, p).alias(f"_v{i}") for (p, _), i in self.paths.items()])
        scalars = [(i) for (p, sc), i in self.paths.items() if sc]
        df = df.select(
            "*",
            *[json_type(F.col(f"_v{i}")).alias(f"_t{i}") for i in scalars],
            *[F.try_variant_get(F.col(f"_v{i}"), "$", "string").alias(f"_s{i}") for i in scalars],
        )
        df = df.select(
            "*",
            *[number_class(F.col(f"_v{i}"), F.col(f"_t{i}"), F.col(f"_s{i}")).alias(f"_c{i}") for i in scalars],
        )
        return fence(df, self.staged_columns())

    def staged_columns(self) -> list[str]:
        out = []
        for (p, sc), i in self.paths.items():
            out.append(f"_v{i}")
            if sc:
                out += [f"_t{i}", f"_s{i}", f"_c{i}"]
        return out


def fence(df, columns: list[str]):
    """Evaluate ``columns`` once, behind a one-row generator.

    Catalyst does not push filters or projections through a generator, so
    later expressions read these columns instead of re-inlining their
    definitions (JSON extractions, lambdas over book levels) into every
    place they are used.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns))))


#: Schema of a book side whose every level is an array of JSON numbers.
NUMERIC_LEVELS = r"^ARRAY<ARRAY<(BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))>>$"


def numeric_levels(side: Column) -> tuple[Column, Column]:
    """Fast read of a side made only of numeric arrays.

    Returns (levels, complete): ``complete`` is true when the side's schema
    proves every value is a JSON number and every level has a price and an
    amount; the typed read then yields the levels without per-level
    lambdas.  Sides with strings, booleans, nulls or short levels take the
    per-level path instead.
    """
    typed = F.try_variant_get(side, "$", "array<array<double>>")
    numeric = F.coalesce(json_type(side).rlike(NUMERIC_LEVELS), F.lit(False))
    complete = numeric & F.coalesce(
        F.forall(typed, lambda lv: (F.size(lv) >= 2) & F.get(lv, 0).isNotNull() & F.get(lv, 1).isNotNull()),
        F.lit(False),
    )
    levels = F.transform(typed, lambda lv: F.struct(F.get(lv, 0).alias("price"), F.get(lv, 1).alias("amount")))
    return levels, complete
