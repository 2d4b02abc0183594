"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation.

Time helpers work on epoch microseconds and therefore give UTC calendar values
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Sign-up email rule: word characters (Unicode letters, digits, underscore),
# '@', one domain label of ASCII letters or underscores, a dot, and a two- or
# three-letter suffix; at most 256 characters; one final line feed tolerated.
EMAIL_PATTERN = r"^[\p{L}\p{Nd}_]+@[A-Za-z_]+\.[A-Za-z]{2,3}\n?\z"
# Wallet address: 40 hexadecimal digits, optionally prefixed by 0x.
ADDRESS_PATTERN = r"^(0x)?[0-9a-fA-F]{40}\z"
ZERO_WALLET = "0" * 40

MAX_INT = 2_147_483_647
MAX_AMOUNT = "9" * 32 + "." + "9" * 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time ------

def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the aligned ``seconds``-long UTC window holding ``ts``."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / width) * width)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / MICROS_PER_SECOND).cast("long")


def iso_timestamp(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC with the fraction dropped."""
    micros = F.unix_micros(_col(ts))
    second_of_day = F.pmod(F.floor(micros / MICROS_PER_SECOND), 86_400)
    return F.format_string(
        "%sT%02d:%02d:%02d",
        utc_date(ts).cast("string"),
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, 3600) / 60).cast("int"),
        F.pmod(second_of_day, 60).cast("int"),
    )


# ----------------------------------------------------------- identities -----

def customer_key(email: Column | str) -> Column:
    """Email lower-cased with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(_col(email), r"^\s+|\s+\z", ""))


def is_valid_email(email: Column | str) -> Column:
    """The sign-up email rule (never NULL: a NULL email is invalid)."""
    e = _col(email)
    return F.coalesce(
        (F.length(e) <= 256) & e.rlike(EMAIL_PATTERN), F.lit(False)
    )


def is_valid_address(address: Column | str) -> Column:
    """40 hex digits with an optional lower-case 0x prefix (never NULL)."""
    return F.coalesce(_col(address).rlike(ADDRESS_PATTERN), F.lit(False))


def wallet_digits(address: Column | str) -> Column:
    """The 40 lower-case hex digits of a valid address, else NULL."""
    a = _col(address)
    return F.when(is_valid_address(a), F.lower(F.regexp_replace(a, r"^0x", "")))


def address_key(address: Column | str) -> Column:
    """Address compared ignoring case and one leading 0x (NULL stays NULL)."""
    return F.lower(F.regexp_replace(_col(address), r"^0[xX]", ""))


# ----------------------------------------------------------------- json -----

def json_value(text: Column | str) -> Column:
    """Raw JSON text parsed to a VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(_col(text))


def json_int_in(v: Column, low: int, high: int) -> Column:
    """The value of a VARIANT that is a JSON integer in [low, high], else NULL.

    Strings, decimals such as ``1.0``, booleans and ``null`` give NULL, unlike
    ``try_variant_get``, which would coerce them.
    """
    as_long = F.try_variant_get(v, "$", "bigint")
    return F.when(
        (F.schema_of_variant(v) == F.lit("BIGINT")) & (as_long >= low) & (as_long <= high), as_long
    )


def positive_long(v: Column) -> Column:
    return json_int_in(v, 1, 2**63 - 1)


def positive_int(v: Column) -> Column:
    return json_int_in(v, 1, MAX_INT).cast("int")


# ---------------------------------------------------------------- money -----

def parse_price(text: Column | str) -> Column:
    """Catalog price text to DECIMAL(38,6); NULL unless a finite number that
    stays above 0 at six decimal places.  Surrounding blanks are allowed and an
    exponent is accepted; ``nan``, ``inf`` and ``1_0`` are not numbers here.
    Prices of 1e32 and more are stored as the largest amount that fits."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+\z", "")
    shaped = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    too_large = t.rlike(r"^\+?[0-9.]*[1-9]")  # above 0, if it doesn't fit
    value = F.coalesce(t.try_cast("decimal(38,6)"), F.when(too_large, largest_amount()))
    return F.when(shaped & (value > 0), value)


def largest_amount() -> Column:
    return F.lit(MAX_AMOUNT).cast("decimal(38,6)")


def split_categories(text: Column | str) -> Column:
    """The pipe-separated category list of a catalog line, untrimmed, with
    empty parts kept (``a||b`` has three parts)."""
    return F.split(_col(text), r"\|", -1)


def amount_due(price: Column | str) -> Column:
    """Order price rounded up to a whole unit, as paid into escrow."""
    return F.ceil(_col(price)).cast("long")


def revert_reason(error: Column | str) -> Column:
    """Text after the first ``revert `` of a logged escrow error, else NULL."""
    e = _col(error)
    pos = F.instr(e, "revert ")
    return F.when(pos > 0, e.substr(pos + 7, F.length(e)))


# ---------------------------------------------------------------- search ----

def like_term(term: str) -> str:
    """A search term as a case-insensitive contains pattern.

    ``%`` and ``_`` keep their wildcard meaning; every other character,
    a backslash too, matches only itself.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def matches_term(text: Column | str, term: str | None) -> Column:
    """Contains-match ignoring letter case with SQL wildcards; empty term = all."""
    if not term:
        return F.lit(True)
    return _col(text).ilike(like_term(term))
