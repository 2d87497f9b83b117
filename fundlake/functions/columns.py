"""Column expressions for symbols, dates, flags and numbers.

Every helper maps ``Column -> Column`` and uses only built-in Spark SQL
functions, so the expressions stay inside whole-stage code generation and
can be reused in any projection or predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.schemas import RULES

# Regular expressions, anchored with \z so a trailing newline never matches.
SIX_DIGITS = r"^[0-9]{6}\z"
EIGHT_DIGITS = r"^[0-9]{8}\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
LETTERS = r"^[A-Za-z]+\z"
# Characters Python's str.strip() removes for ASCII text.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- numbers

def finite_or_null(c) -> Column:
    """NaN and +/-infinity become SQL NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; infinities are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def rnd(c, places: int) -> Column:
    """Half-to-even rounding at ``places`` decimals, computed as
    ``rint(x * 10^d) / 10^d`` so it agrees with NumPy/pandas rounding on
    binary doubles. NaN becomes NULL."""
    scale = F.lit(float(10 ** places))
    return F.rint(nan_to_null(c) * scale) / scale


def pct_change(close, preclose) -> Column:
    """Percent change ``rnd((close / preclose - 1) * 100, 4)``; NULL when an
    input is missing or NaN, or the previous close is zero."""
    close, preclose = nan_to_null(close), nan_to_null(preclose)
    ratio = F.try_divide(close, F.when(preclose != 0, preclose))
    return rnd((ratio - F.lit(1.0)) * F.lit(100.0), 4)


def is_plain_number(c) -> Column:
    """True when the text is a plain decimal number (no ``nan``, ``1d`` ...)."""
    return F.coalesce(_col(c).rlike(PLAIN_NUMBER), F.lit(False))


def text_to_double(c) -> Column:
    """Text to double; anything that is not a plain number gives NULL."""
    c = _col(c)
    return F.when(is_plain_number(c), c.try_cast("double"))


def whole_volume(c) -> Column:
    """Number text to a whole count, truncated toward zero."""
    return text_to_double(c).try_cast("long")


# ---------------------------------------------------------------- symbols

def strip_spaces(c) -> Column:
    """Remove leading and trailing spaces only (tabs are kept)."""
    return F.trim(_col(c))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def exchange_suffix(code) -> Column:
    """``.SZ`` for codes starting 15, 16, 0 or 3; ``.SH`` for all others."""
    code = _col(code)
    sz = F.lit(False)
    for prefix in RULES.shenzhen_prefixes:
        sz = sz | code.startswith(prefix)
    return F.when(sz, F.lit(".SZ")).otherwise(F.lit(".SH"))


def fund_symbol(c) -> Column:
    """Standard fund symbol: trimmed of spaces; dotted text is kept as it is;
    a bare code gets its exchange suffix."""
    t = strip_spaces(c)
    return F.when(t.contains("."), t).otherwise(F.concat(t, exchange_suffix(t)))


def symbol_from_code(code) -> Column:
    """Symbol for a bare six-digit code."""
    t = strip_spaces(code)
    return F.concat(t, exchange_suffix(t))


def index_symbol(code) -> Column:
    """Index symbol: ``.SZ`` for codes starting 399, else ``.SH``."""
    code = _col(code)
    return F.concat(code, F.when(code.startswith("399"), F.lit(".SZ")).otherwise(F.lit(".SH")))


def bare_code(c) -> Column:
    """Code without exchange: for ``sh.510300`` the text after the first dot
    (the part before it is letters), for ``510300.SH`` the text before it."""
    t = strip_spaces(c)
    head = F.substring_index(t, ".", 1)
    after = F.substring(t, F.instr(t, ".") + 1, F.lit(1 << 30))
    dotted = F.when(F.coalesce(head.rlike(LETTERS), F.lit(False)), after).otherwise(head)
    return F.when(t.contains("."), dotted).otherwise(t)


def text_after_dot(c) -> Column:
    """Text after the first dot; undotted input unchanged."""
    c = _col(c)
    return F.when(c.contains("."), F.substring(c, F.instr(c, ".") + 1, F.lit(1 << 30))).otherwise(c)


def vendor_code(code) -> Column:
    """Vendor request key: ``sh`` + code when it starts 5 or 6, else ``sz`` + code."""
    code = _col(code)
    sh = code.startswith("5") | code.startswith("6")
    return F.concat(F.when(sh, F.lit("sh")).otherwise(F.lit("sz")), code)


def valid_code_text(c) -> Column:
    """Quality rule C4 predicate: the untrimmed text before the first dot is
    exactly six ASCII digits. NULL input is invalid."""
    return F.coalesce(F.substring_index(_col(c), ".", 1).rlike(SIX_DIGITS), F.lit(False))


def wide_band(code) -> Column:
    """Boards with the wide (20%) daily band: codes starting 15 or 58."""
    code = _col(code)
    out = F.lit(False)
    for prefix in RULES.wide_band_prefixes:
        out = out | code.startswith(prefix)
    return F.coalesce(out, F.lit(False))


# ---------------------------------------------------------------- dates

def trade_date(c) -> Column:
    """Trade date from feed text: eight digits read as yyyyMMdd, otherwise the
    first ten characters read as yyyy-M-d; anything else (blank, N/A,
    slashes, impossible days) gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd")
    ).otherwise(F.try_to_date(F.substring(c, 1, 10), "yyyy-M-d"))


def day_texts(day: dt.date) -> list[str]:
    """Every text that ``trade_date`` reads as this day, apart from what may follow an ISO date."""
    months, days = {f"{day.month:02d}", str(day.month)}, {f"{day.day:02d}", str(day.day)}
    return sorted({day.strftime("%Y%m%d")} | {f"{day:%Y}-{m}-{d}" for m in months for d in days})


def may_be_day(c, *days: dt.date) -> Column:
    """True for all feed texts that ``trade_date`` reads as one of the days, and for few
    others. A plain text filter, which a Parquet scan can use to skip row groups."""
    c = _col(c)
    found = c.isin([text for day in days for text in day_texts(day)])
    for day in days:
        found = found | c.startswith(day.isoformat())
    return found


def iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` text to date; blank, ``0000-00-00``, slashes or
    impossible days give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def month_key(d) -> Column:
    """``yyyy-MM`` month key of a date."""
    return F.date_format(_col(d), "yyyy-MM")


# ---------------------------------------------------------------- flags

def st_flag(c) -> Column:
    """Special-treatment flag text to boolean: true when the trimmed,
    upper-cased text is 1, TRUE, Y or YES; anything else, NULL included,
    is false."""
    t = F.upper(strip_whitespace(c))
    return F.coalesce(t.isin(*RULES.st_true_texts), F.lit(False))
