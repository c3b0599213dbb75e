"""Parsing of the export's text forms: money, local timestamps and person names.

Every helper is a pure Column expression built from Spark's own functions, so the
parsing runs in the JVM next to the scan and never through Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Placeholder keys that mean "nobody" once a name has been normalised.
EMPTY_NAME_KEYS = ("", "nan", "none")

# The three timestamp layouts the booking system exports, as whole-text patterns:
# ISO `YYYY-MM-DD HH:MM:SS`, US 12-hour `MM/DD/YYYY HH:MM AM`, US 24-hour `MM/DD/YYYY HH:MM`.
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US12_TS = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} (AM|PM)\z"
_US24_TS = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Unicode white space (the White_Space property), trimmed from money text.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Money text to ``decimal(18,2)``.

    Every ``$`` and ``,`` is removed, surrounding white space trimmed, and ``(x)``
    read as ``-x``. What remains must be an optional minus and digits with an
    optional fraction; anything else (blank, ``nan``, ``comp``, ``(-5)``) is null.
    """
    s = F.btrim(F.translate(_as_col(c), "$,", ""), F.lit(WHITE_SPACE))
    paren = s.startswith("(") & s.endswith(")")
    s = F.when(paren, F.concat(F.lit("-"), F.substring(s, F.lit(2), F.length(s) - 2))).otherwise(s)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast(MONEY_TYPE))


def _part(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def timestamp_ntz(c: Column | str) -> Column:
    """Export time text to ``timestamp_ntz``; unreadable text gives null.

    The whole text must match one layout. Impossible dates and out-of-range
    fields give null, and 12 AM is midnight. The result does not depend on the
    session time zone.
    """
    s = _as_col(c)
    zero = F.lit(0)
    iso = F.try_make_timestamp_ntz(
        _part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2),
        _part(s, 12, 2), _part(s, 15, 2), _part(s, 18, 2),
    )
    hour12 = _part(s, 12, 2)
    us12 = F.when(
        hour12.between(1, 12),
        F.try_make_timestamp_ntz(
            _part(s, 7, 4), _part(s, 1, 2), _part(s, 4, 2),
            (hour12 % 12) + F.when(F.substring(s, 18, 2) == "PM", 12).otherwise(0),
            _part(s, 15, 2), zero,
        ),
    )
    us24 = F.try_make_timestamp_ntz(
        _part(s, 7, 4), _part(s, 1, 2), _part(s, 4, 2),
        _part(s, 12, 2), _part(s, 15, 2), zero,
    )
    return (
        F.when(s.rlike(_ISO_TS), iso)
        .when(s.rlike(_US12_TS), us12)
        .when(s.rlike(_US24_TS), us24)
        .cast("timestamp_ntz")
    )


def name_key(c: Column | str) -> Column:
    """A person's matching key: Unicode white-space runs made one space, trimmed, lower-cased.

    Keys ``""``, ``nan`` and ``none`` mean nobody and become null. No Unicode
    normalisation is applied, so composed and decomposed accents stay distinct.
    """
    k = F.lower(F.trim(F.regexp_replace(_as_col(c), r"(?U)\s+", " ")))
    return F.when(~k.isin(*EMPTY_NAME_KEYS), k)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``ann o'neil-smith`` gives ``Ann O'Neil-Smith``: apostrophes, hyphens and
    combining marks end a run, as in Python's ``str.title``.
    """
    runs = F.regexp_extract_all(_as_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round halves away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_as_col(c), scale)


def file_location(file_col: Column | str) -> Column:
    """The location code, ``L`` plus five digits, embedded in an export file name."""
    return F.regexp_extract(_as_col(file_col), r"(L[0-9]{5})", 1)


def file_year(file_col: Column | str) -> Column:
    """The first four-digit year after the location code in an export file name."""
    y = F.regexp_extract(_as_col(file_col), r"L[0-9]{5}[^0-9]*([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))


def weekday_name(d: Column | str) -> Column:
    """``Mon`` .. ``Sun`` for a date, independent of locale settings."""
    idx = F.weekday(_as_col(d))  # 0 = Monday
    names = F.array(*[F.lit(w) for w in _WEEKDAYS])
    return F.element_at(names, idx + 1)
