"""Column functions that clean raw feed values.

All are native Spark expressions (no Python UDF), so they stay inside
whole-stage code generation. Parsers check the text against a pattern before
casting, because Spark's string-to-double cast also accepts forms such as
``1.5d`` or ``Infinity`` that the feeds never mean as numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Decimal text with an optional exponent, such as 4.469000E-01.
SCIENTIFIC_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A whole tract number as spreadsheets export it: digits, digits with a
# ".0" suffix, or scientific notation such as 6.901123456e+09.
TRACT_PATTERN = r"^(\d+(\.0*)?|(\d+\.?\d*|\.\d+)[eE][+]?\d+)$"
TRACT_DIGITS = 11
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnOrName) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def label(c: ColumnOrName) -> Column:
    """Normalized label: surrounding white space removed, then lower-cased."""
    return F.lower(strip(c))


def nonempty_label(c: ColumnOrName) -> Column:
    """:func:`label`, or null when the value is null or empty after trimming."""
    lab = label(c)
    return F.when(F.length(lab) > 0, lab)


def parse_price(c: ColumnOrName) -> Column:
    """Asking price: drop every '$' and ',', trim, read as a decimal number.

    'Unpriced', '$1.2M', lease rates such as '$31/SF/yr' and null give null.
    """
    s = strip(F.regexp_replace(_col(c), r"[$,]", ""))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def price_is_malformed(c: ColumnOrName) -> Column:
    """True when the price text holds a digit but is not a decimal number."""
    raw = _col(c)
    s = strip(F.regexp_replace(raw, r"[$,]", ""))
    return raw.rlike(r"\d") & ~s.rlike(DECIMAL_PATTERN)


def parse_area(c: ColumnOrName) -> Column:
    """Land area text (decimal or scientific) as a double; 0, empty or
    unreadable text gives null."""
    s = strip(c)
    value = F.when(s.rlike(SCIENTIFIC_PATTERN), s.try_cast("double"))
    return F.when(value > 0, value)


def tract_number_from_text(c: ColumnOrName) -> Column:
    """A tract written as text, read whole as a non-negative integer; null if
    unreadable, fractional or longer than 11 digits."""
    return _tract(c, lambda value: value.cast("bigint"))


def _tract(c: ColumnOrName, form: Callable[[Column], Column]) -> Column:
    """``form`` of a tract read from text. Spark repeats an expression wherever it is used,
    so the text is read once into an array and checked there."""
    s = strip(c)
    value = F.when(s.rlike(TRACT_PATTERN), s.try_cast("double"))
    whole = F.transform(F.array(value), lambda v: F.when((v < 1e11) & (v == F.floor(v)), form(v)))
    return whole[0]


def tract_from_number(c: ColumnOrName) -> Column:
    """11-character zero-padded tract id from an integer tract number."""
    n = _col(c)
    return F.when((n >= 0) & (n < 10 ** TRACT_DIGITS),
                  F.lpad(n.cast("string"), TRACT_DIGITS, "0"))


def tract_from_text(c: ColumnOrName) -> Column:
    """11-character zero-padded tract id from tract text in any exported form."""
    return _tract(c, lambda value: F.lpad(value.cast("bigint").cast("string"), TRACT_DIGITS, "0"))


def clean_square_feet(c: ColumnOrName) -> Column:
    """Floor area with a sign error undone, as a 32-bit integer."""
    return F.abs(_col(c)).try_cast("int")


def size_category(sqft: ColumnOrName) -> Column:
    """'Large' above 5000 sq ft, 'Medium' above 3000, otherwise 'Small'."""
    s = _col(sqft)
    return F.when(s > 5000, "Large").when(s > 3000, "Medium").otherwise("Small")


def price_per_sqft(price: ColumnOrName, sqft: ColumnOrName) -> Column:
    """Price per square foot rounded half-up to cents; null unless price is
    present and the area is positive."""
    p, s = _col(price), _col(sqft)
    return F.when(p.isNotNull() & (s > 0), F.round(p / s, 2))


def meters_to_km(c: ColumnOrName) -> Column:
    return _col(c) / 1000.0


def foot_traffic_proxy(km: ColumnOrName) -> Column:
    """1 / (km + 1): close to 1 next to a station, falling with distance."""
    return F.try_divide(F.lit(1.0), _col(km) + 1.0)


def weighted_rating(rating: ColumnOrName, n: ColumnOrName) -> Column:
    """rating × n / (n + 1), damping ratings with few reviews; 0 if either is null."""
    r, k = _col(rating), _col(n)
    return F.coalesce(F.try_divide(r * k, k + 1.0), F.lit(0.0))


def aggregate_sentiment(top: ColumnOrName, low: ColumnOrName) -> Column:
    """Mean of best- and worst-review sentiment, the one present, else 0."""
    t, lo = _col(top), _col(low)
    return F.coalesce((t + lo) / 2.0, t, lo, F.lit(0.0))


def population_density(pop: ColumnOrName, area: ColumnOrName, *,
                       area_scale: float = 1.0, factor: float = 1.0) -> Column:
    """pop / (area × area_scale) × factor; null unless area > 0."""
    a = _col(area)
    return F.when(a > 0, _col(pop) / (a * area_scale) * factor)


def clip(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike least/greatest)."""
    x = _col(c)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def has_competitors(count: ColumnOrName) -> Column:
    return F.when(_col(count) > 0, 1).otherwise(0)


def cheapness(ppsf: ColumnOrName) -> Column:
    """1 / ln(1 + price per sq ft); null when the price is null or 0."""
    return F.try_divide(F.lit(1.0), F.log1p(_col(ppsf)))
