"""Column expressions for parsing, cleaning and classifying award rows.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and need no Python at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderscope import schema as S

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A day/month/two-digit-year date: one or two digits for day and month, exactly two for the year.
_DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2}$"


def parse_dmy_date(c: ColumnOrName, pivot: int = 68) -> Column:
    """Parse `d/m/yy` text into a date; anything else becomes null.

    Two-digit years up to `pivot` are read as 20xx and later ones as 19xx.
    Four-digit years, ISO text, impossible dates such as 31/02 and junk give null.
    Spark reads `yy` as 2000-2099, so years after the pivot move back a century
    (leap days agree, as 19xx and 20xx share leap years for xx above 00).
    """
    s = _c(c)
    parsed = F.try_to_date(s, "d/M/yy")
    shifted = F.when(F.year(parsed) > 2000 + pivot, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(s.rlike(_DMY_PATTERN), shifted)


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    x = _c(c)
    return F.when(~F.isnan(x), x)


def missing_token_to_null(c: ColumnOrName, tokens: Iterable[str] = S.MISSING_TOKENS) -> Column:
    """A string equal to one of the missing-value tokens becomes null.

    Spark turns the literal list into one hash-set lookup per value.
    """
    x = _c(c)
    return F.when(~x.isin(list(tokens)), x)


def positive_or_null(c: ColumnOrName) -> Column:
    """Keeps values above zero; zero, negative, NaN and null become null."""
    x = _c(c)
    return F.when((x > 0) & ~F.isnan(x), x)


def cap_value(c: ColumnOrName, cap: float = S.VALUE_CAP) -> Column:
    """Caps a value at `cap`; null stays null (unlike `least`)."""
    x = _c(c)
    return F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)


def clean_value(c: ColumnOrName, cap: float = S.VALUE_CAP) -> Column:
    """Null unless above zero, then capped."""
    return cap_value(positive_or_null(c), cap)


# Every character that str.isspace() accepts (tabs, line breaks, separators, Unicode spaces);
# none lies above U+3000.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_space(c: ColumnOrName) -> Column:
    """Removes leading and trailing white space of every kind (tabs, newlines included)."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def first_country_token(c: ColumnOrName, sep: str = "---") -> Column:
    """The text before the first `sep`, stripped; `---PT` gives an empty string."""
    return strip_space(F.substring_index(_c(c), sep, 1))


def award_year(c: ColumnOrName) -> Column:
    return F.year(_c(c))


def award_quarter(c: ColumnOrName) -> Column:
    return F.quarter(_c(c))


def award_month(c: ColumnOrName) -> Column:
    return F.month(_c(c))


def cpv_division(c: ColumnOrName, pad: bool = False) -> Column:
    """First two characters of the CPV code's decimal digits.

    Codes are stored as numbers, so a code that started with 0 has lost it and
    3300000 gives '33'. With `pad=True` the code is first padded to eight digits.
    """
    text = _c(c).cast("string")
    if pad:
        text = F.lpad(text, 8, "0")
    return F.substring(text, 1, 2)


def covid_period(c: ColumnOrName, periods=S.COVID_PERIODS) -> Column:
    """COVID period of a publication year; years outside the periods and null give 'unknown'."""
    y = _c(c)
    out = None
    for name, years in periods:
        out = (F.when if out is None else out.when)(y.isin(years), F.lit(name))
    return out.otherwise(F.lit("unknown"))


def value_band(c: ColumnOrName, bands=S.VALUE_BANDS) -> Column:
    """Size band of a notice value: unknown, low, mid, high or very_high."""
    v = _c(c)
    out = F.when(v.isNull(), F.lit("unknown"))
    for name, upper in bands:
        out = out.when(v < F.lit(upper), F.lit(name))
    return out.otherwise(F.lit("very_high"))


def yn_to_boolean(c: ColumnOrName) -> Column:
    """Exactly 'Y' is true, exactly 'N' is false, anything else is null."""
    x = _c(c)
    return F.when(x == "Y", F.lit(True)).when(x == "N", F.lit(False))


def competition_level(c: ColumnOrName) -> Column:
    """Competition from the number of offers: unknown, single_bidder, low, medium or high."""
    n = _c(c)
    return (
        F.when(n.isNull(), F.lit("unknown"))
        .when(n == 1, F.lit("single_bidder"))
        .when(n <= 5, F.lit("low"))
        .when(n <= 10, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def procedure_category(c: ColumnOrName, categories=S.PROCEDURE_CATEGORIES) -> Column:
    """Procedure category by exact code text; other text and null give 'other'."""
    code = _c(c)
    out = None
    for name, codes in categories:
        out = (F.when if out is None else out.when)(code.isin(codes), F.lit(name))
    return out.otherwise(F.lit("other"))


def _lookup(c: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(c)), F.lit(default))


def cpv_category_name(c: ColumnOrName, names: Mapping[str, str] = S.CPV_CATEGORY_NAMES) -> Column:
    """Category name of a CPV division; any other division or null is 'Other'."""
    return F.when(_c(c).isNull(), F.lit(S.OTHER_CATEGORY)).otherwise(_lookup(c, names, S.OTHER_CATEGORY))


def cpv_display_name(c: ColumnOrName, names: Mapping[str, str] = S.CPV_DISPLAY_NAMES) -> Column:
    """Display name of a CPV division for exploration reports."""
    return F.when(_c(c).isNull(), F.lit(S.OTHER_CATEGORY)).otherwise(_lookup(c, names, S.OTHER_CATEGORY))


def cpv_display_label(division: ColumnOrName, name: ColumnOrName) -> Column:
    """'<division> — <name>'."""
    return F.concat(_c(division), F.lit(" — "), _c(name))


def boolean_to_yn(c: ColumnOrName) -> Column:
    """True is 'Y', false is 'N', null stays null."""
    b = _c(c)
    return F.when(b, F.lit("Y")).when(~b, F.lit("N"))


def date_to_iso(c: ColumnOrName) -> Column:
    """A date as 'yyyy-MM-dd' text; null stays null."""
    return F.date_format(_c(c), "yyyy-MM-dd")


def round_half_up(c: ColumnOrName, digits: int) -> Column:
    """Rounds half away from zero on the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(_c(c).cast("double"), digits)


def safe_percent(part: ColumnOrName, whole: ColumnOrName, digits: int | None = 2) -> Column:
    """100 * part / whole in doubles, rounded; null when whole is 0 or null."""
    p = _c(part).cast("double")
    w = _c(whole).cast("double")
    pct = F.when(w != 0, F.lit(100.0) * p / w)
    return pct if digits is None else round_half_up(pct, digits)


def scale_and_round(c: ColumnOrName, unit: float, digits: int = 2) -> Column:
    """Expresses money in units such as billions (1e9) or millions (1e6), rounded."""
    return round_half_up(_c(c).cast("double") / F.lit(float(unit)), digits)
