"""Column expressions built from Spark built-ins.

Everything here stays in the JVM and inside whole-stage code generation: UTF-8
repair, space trimming, XML escaping, UTC calendar parts and number formatting.
Calendar parts come from epoch microseconds, so they are UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000

# Characters that XML 1.0 does not allow in a document: C0 controls other than
# tab, line feed and carriage return, and the non-characters U+FFFE and U+FFFF.
XML_FORBIDDEN_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FFFE}\\x{FFFF}]"


def _col(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def utf8_text(payload: Column | str) -> Column:
    """Binary payload as UTF-8 text; each ill-formed byte run becomes U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def utf8_valid(payload: Column | str) -> Column:
    """True when a binary payload is valid UTF-8; null for a null payload."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs, newlines and NBSP stay."""
    return F.trim(_col(text))


def xml_escape(text: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for use as element text."""
    escaped = F.replace(_col(text), F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit(">"), F.lit("&gt;"))


def has_forbidden_xml_chars(text: Column | str) -> Column:
    """True when a text holds a character that XML 1.0 forbids."""
    return _col(text).rlike(XML_FORBIDDEN_CHARS)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC: the instant, free of any time zone."""
    return F.unix_micros(_col(ts))


def _floor_div(micros: Column, unit: int) -> Column:
    """Integer division rounding toward minus infinity, exact for every long."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = _floor_div(epoch_micros(ts), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour (0-23) of a timestamp."""
    return _floor_div(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_parts(ts: Column | str) -> dict[str, Column]:
    """``year``, ``month``, ``day``, ``hour`` of a timestamp in UTC, as ints."""
    date = utc_date(ts)
    return {
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day": F.dayofmonth(date).cast("int"),
        "hour": utc_hour(ts),
    }


def utc_iso_micros(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, whatever the session time zone."""
    micros = epoch_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))

    def two(unit_micros: int, modulo: int) -> Column:
        part = F.pmod(_floor_div(of_day, unit_micros), F.lit(modulo))
        return F.lpad(part.cast("string"), 2, "0")

    fraction = F.lpad(F.pmod(micros, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit("T"),
        two(MICROS_PER_HOUR, 24),
        F.lit(":"),
        two(MICROS_PER_MINUTE, 60),
        F.lit(":"),
        two(MICROS_PER_SECOND, 60),
        F.lit("."),
        fraction,
        F.lit("Z"),
    )


def _digits_chain(value: Column) -> Column:
    """The fewest significant digits (1 to 17) whose correctly rounded
    ``d.ddde±XX`` form reads back as ``value``, tried in order of length."""

    def first_that_reads_back(found: Column, digits: Column) -> Column:
        candidate = F.call_function(
            "format_string", F.concat(F.lit("%."), (digits - F.lit(1)).cast("string"), F.lit("e")), value
        )
        return F.coalesce(found, F.when(candidate.try_cast("double") == value, candidate))

    return F.aggregate(F.sequence(F.lit(1), F.lit(17)), F.lit(None).cast("string"), first_that_reads_back)


def shortest_decimal_text(x: Column | str) -> Column:
    """A double as text with the fewest significant digits that read back as the
    same double.

    The JVM's own text is shortest for almost every value, but not for all on
    every JDK.  It is kept when one digit fewer does not read back (a correctly
    rounded shorter form reads back whenever any shorter form does); otherwise the
    digits are chosen one count at a time.  The result is plain (``25.99``) or
    scientific (``5.67700005E7``, ``6.749640945984559e+16``)."""
    value = _col(x).cast("double")
    jvm = value.cast("string")
    mantissa = F.regexp_extract(jvm, r"^-?([0-9.]+)", 1)
    significant = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "^0+|0+$", "")
    n = F.length(significant)
    fewer = F.call_function("format_string", F.concat(F.lit("%."), (n - F.lit(2)).cast("string"), F.lit("e")), value)
    fewer_reads_back = F.coalesce(fewer.try_cast("double") == value, F.lit(False))
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(special | (n <= 1) | ~fewer_reads_back, jvm)
        .otherwise(_digits_chain(value))
    )


def plain_from_decimal_text(text: Column | str) -> Column:
    """Rewrite the text of :func:`shortest_decimal_text` as a plain decimal: no
    exponent, at least one digit after the point."""
    text = _col(text)
    pattern = r"^(-?)(\d)(?:\.(\d+))?[eE]([+-]?\d+)$"
    is_sci = text.rlike(pattern)
    sign = F.regexp_extract(text, pattern, 1)
    frac = F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(text, pattern, 2), frac)
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    n_digits = F.length(digits)
    int_len = exp + F.lit(1)
    # Non-negative exponent: the point moves right by exp places.
    plain_pos = F.when(
        n_digits > int_len,
        F.concat(sign, digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n_digits)),
    ).otherwise(F.concat(sign, F.rpad(digits, int_len, "0"), F.lit(".0")))
    # Negative exponent: zeros between the point and the digits.
    plain_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    # Already plain: drop trailing zeros after the point, keeping one digit.
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(text.isNull(), text).when(~is_sci & text.contains("."), plain).when(~is_sci, text).when(
        exp >= 0, plain_pos
    ).otherwise(plain_neg)


def plain_decimal(x: Column | str) -> Column:
    """A double as plain decimal text: shortest round-trip digits, no exponent,
    at least one digit after the point (``25.99``, ``56770000.5``, ``0.001``).

    One expression, convenient for small plans; :func:`with_plain_decimal`
    computes the same text in two projections, which keeps generated code small
    when it feeds a larger expression."""
    return plain_from_decimal_text(shortest_decimal_text(x))


def with_plain_decimal(df, column: str, out: str):
    """Add ``out``, the plain decimal text of ``column``, in two projections: the
    shortest digits first, then their plain form."""
    return df.withColumn(out, shortest_decimal_text(F.col(f"`{column}`"))).withColumn(
        out, plain_from_decimal_text(F.col(f"`{out}`"))
    )
