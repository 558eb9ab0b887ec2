"""Instrument naming rules of the exchange, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Request scopes: logical currency -> (endpoint currency, instrument name prefix).
#: SOL contracts are served by the shared USDC endpoint and named SOL_USDC-.
SCOPES = {
    "BTC": ("BTC", "BTC-"),
    "ETH": ("ETH", "ETH-"),
    "SOL": ("USDC", "SOL_USDC-"),
}

#: Index used to price each currency's contracts.
CURRENCY_INDEX = {"BTC": "btc_usd", "ETH": "eth_usd", "SOL": "sol_usdc"}

#: Perpetual symbols the exchange expects per currency, in request order.
PERPETUALS = ["BTC-PERPETUAL", "ETH-PERPETUAL", "SOL_USDC-PERPETUAL"]

#: Spellings that all mean the SOL perpetual (after trim, upper-case, '/' removed).
SOL_ALIASES = [
    "SOL",
    "SOLUSDC",
    "SOL-USDC",
    "SOL_USDC",
    "SOLUSDC-PERPETUAL",
    "SOL-USDC-PERPETUAL",
]

#: Endings removed (one, first match) before '-PERPETUAL' is appended.
PERPETUAL_SUFFIXES = ["PERPETUAL", "USDT", "USD"]

MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr


def scope_prefix(currency: Column) -> Column:
    """Instrument-name prefix of a request currency (null when unsupported)."""
    return _map_lookup({k: v[1] for k, v in SCOPES.items()}, currency)


def endpoint_currency(currency: Column) -> Column:
    """Currency the exchange endpoint is called with (null when unsupported)."""
    return _map_lookup({k: v[0] for k, v in SCOPES.items()}, currency)


def currency_index(currency: Column) -> Column:
    return _map_lookup(CURRENCY_INDEX, currency)


def in_scope(name: Column, currency: Column) -> Column:
    """True when the name starts with the prefix of its request currency."""
    return F.coalesce(name.startswith(scope_prefix(currency)), F.lit(False))


def strip_ws(text: Column) -> Column:
    """Trim all white space (tabs and newlines included) from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def canonical_symbol(symbol: Column) -> Column:
    """Perpetual alias -> exchange instrument name; null for an empty symbol.

    Trim, upper-case and remove every '/'; the SOL spellings map to the USDC
    perpetual; a name with a dash is kept; otherwise one trailing PERPETUAL,
    USDT or USD is removed and '-PERPETUAL' appended.
    """
    s = F.regexp_replace(F.upper(strip_ws(symbol)), "/", "")
    n = F.length(s)
    base = s
    for suffix in reversed(PERPETUAL_SUFFIXES):
        base = F.when(s.endswith(suffix), F.left(s, n - len(suffix))).otherwise(base)
    return (
        F.when(s == "", F.lit(None).cast("string"))
        .when(s.isin(*SOL_ALIASES), F.lit("SOL_USDC-PERPETUAL"))
        .when(s.contains("-"), s)
        .otherwise(F.concat(base, F.lit("-PERPETUAL")))
    )


def symbol_error(symbol: Column) -> Column:
    """'empty symbol' when nothing is left after trimming, else null."""
    s = F.regexp_replace(F.upper(strip_ws(symbol)), "/", "")
    return F.when(F.coalesce(s, F.lit("")) == "", F.lit("empty symbol"))


def currency_of(name: Column) -> Column:
    """Currency of an instrument name: text before the first dash, less '_USDC'."""
    return F.regexp_replace(F.substring_index(name, "-", 1), "_USDC$", "")


def instrument_type(name: Column, kind: Column) -> Column:
    """option when the requested kind is option, perp for -PERPETUAL, else future."""
    return (
        F.when(kind == "option", F.lit("option"))
        .when(name.endswith("-PERPETUAL"), F.lit("perp"))
        .otherwise(F.lit("future"))
    )


def is_option_shaped(name: Column) -> Column:
    """At least four dash parts, last C or P (case-sensitive), numeric strike."""
    parts = F.split(name, "-")
    return F.coalesce(
        (F.size(parts) >= 4)
        & F.try_element_at(parts, F.lit(-1)).isin("C", "P")
        & F.try_element_at(parts, F.lit(-2)).rlike(r"^(\d+\.?\d*|\.\d+)$"),
        F.lit(False),
    )


def option_expiry(name: Column) -> Column:
    """Expiry date of a name with at least four dash parts (upper-cased), else null."""
    parts = F.split(F.upper(name), "-")
    return F.when(F.size(parts) >= 4, _expiry_date(F.try_element_at(parts, F.lit(-3))))


def expiry_from_text(exp: Column) -> Column:
    """Date from expiry text such as 5JUN26 or 26JUN26 (upper-cased first)."""
    return _expiry_date(F.upper(exp))


def _expiry_date(exp: Column) -> Column:
    """Date from d or dd, three-letter English month, two-digit year (20YY)."""
    pattern = r"^(\d{1,2})([A-Z]{3})(\d{2})$"
    m = F.regexp_extract(exp, pattern, 2)
    pos = F.instr(F.lit(MONTHS), m)
    month = F.when((F.length(m) == 3) & (pos > 0) & ((pos - 1) % 3 == 0), (pos + 2) / 3)
    day = F.regexp_extract(exp, pattern, 1)
    year = F.regexp_extract(exp, pattern, 3)
    return F.when(
        month.isNotNull(),
        F.try_to_date(
            F.format_string("20%s-%02d-%02d", year, month.cast("int"), day.try_cast("int")), "yyyy-MM-dd"
        ),
    )


def option_contract(name: Column) -> Column:
    """Parse an option name into struct(name, underlying, expiry_date, strike, option_type).

    The name is upper-cased and needs at least four dash parts whose last
    three are expiry (d or dd, three-letter month, two-digit year 20YY),
    strike and side C or P.  Returns null when any part fails.
    """
    up = F.upper(name)
    parts = F.split(up, "-")
    n = F.size(parts)
    exp = F.try_element_at(parts, F.lit(-3))
    m = F.regexp_extract(exp, r"^(\d{1,2})([A-Z]{3})(\d{2})$", 2)
    pos = F.instr(F.lit(MONTHS), m)
    month = F.when((F.length(m) == 3) & (pos > 0) & ((pos - 1) % 3 == 0), (pos + 2) / 3)
    day = F.regexp_extract(exp, r"^(\d{1,2})([A-Z]{3})(\d{2})$", 1)
    year = F.regexp_extract(exp, r"^(\d{1,2})([A-Z]{3})(\d{2})$", 3)
    expiry = F.try_to_date(
        F.format_string("20%s-%02d-%02d", year, month.cast("int"), day.try_cast("int")),
        "yyyy-MM-dd",
    )
    strike_text = F.try_element_at(parts, F.lit(-2))
    strike = F.when(strike_text.rlike(r"^(\d+\.?\d*|\.\d+)$"), strike_text.try_cast("double"))
    side = F.try_element_at(parts, F.lit(-1))
    option_type = F.when(side == "C", F.lit("call")).when(side == "P", F.lit("put"))
    ok = (n >= 4) & month.isNotNull() & expiry.isNotNull() & strike.isNotNull() & option_type.isNotNull()
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(
            up.alias("instrument_name"),
            F.array_join(F.slice(parts, F.lit(1), n - 3), "-").alias("underlying"),
            expiry.alias("expiry_date"),
            strike.alias("strike"),
            option_type.alias("option_type"),
        ),
    )
