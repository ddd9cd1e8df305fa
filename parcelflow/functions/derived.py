"""Column expressions for the parcel and sale measures used across the workflow.

Each function returns a ``Column``; none of them raises on bad input.  Division uses
``try_divide`` so that a zero divisor gives NULL instead of an error (ANSI mode) or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# County FIPS codes of the three counties in the extract and their names.
COUNTY_BY_FIPS = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}
# Text rules applied to the FIPS code written as text, in order; a later match overrides an
# earlier one.
COUNTY_TEXT_RULES = [("111", "Ventura"), ("037", "Los Angeles"), ("059", "Orange")]
# Residential land-use codes kept by the acquisition job.
RESIDENTIAL_LAND_USE = [260, 261, 262, 263, 264, 266]
# Land-use descriptions of single-unit homes kept in the analysis table.
SINGLE_UNIT_HOMES = [
    "Single Family Residential",
    "Manufactured, Modular, Prefabricated Homes",
    "Condominium",
]
# Year at which a home's age is measured: the sale year the workflow analyses.
AGE_AT_YEAR = 2017


def _num(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def sale_date(text: str | Column) -> Column:
    """A sale date from text: surrounding spaces removed, strict ``yyyy-MM-dd``, real dates only.

    NULL, malformed and impossible dates (such as 2017-02-29) give NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(trimmed, "yyyy-MM-dd"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with NULL for a NULL or NaN input or a zero divisor."""
    n, d = _num(num), _num(den)
    return F.when(d != 0, F.try_divide(n, d))


def percent_ratio(num: str | Column, den: str | Column) -> Column:
    return safe_ratio(num, den) * F.lit(100.0)


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy does (0.125 -> 0.12, 1.015 -> 1.01)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def tax_rate(taxamount: str = "taxamount", value: str = "taxvaluedollarcnt") -> Column:
    """Property tax as a percentage of the assessed value."""
    return percent_ratio(taxamount, value)


def price_per_sqft(value: str = "taxvaluedollarcnt",
                   area: str = "calculatedfinishedsquarefeet") -> Column:
    """Assessed value per finished square foot, rounded half-even to cents."""
    return round_half_even(safe_ratio(value, area), 2)


def home_age(yearbuilt: str = "yearbuilt", year: int = AGE_AT_YEAR) -> Column:
    return F.lit(float(year)) - _num(yearbuilt)


def county_from_fips(fips: str = "fips") -> Column:
    """County name from a numeric FIPS code; other codes and NULL give NULL."""
    col = _num(fips)
    out = F.lit(None).cast("string")
    for code, name in reversed(list(COUNTY_BY_FIPS.items())):
        out = F.when(col == F.lit(float(code)), F.lit(name)).otherwise(out)
    return out


def fips_text(fips: str = "fips") -> Column:
    """FIPS code as the text of a float with one decimal (6037 -> '6037.0')."""
    return F.format_string("%.1f", _num(fips))


def state_from_fips_text(text: Column) -> Column:
    """California when the FIPS text starts with 6 (the state code), else NULL."""
    return F.when(text.startswith("6"), F.lit("California"))


def county_from_fips_text(text: Column) -> Column:
    """Apply :data:`COUNTY_TEXT_RULES` in order; the last matching rule wins."""
    out = F.lit(None).cast("string")
    for pattern, name in COUNTY_TEXT_RULES:
        out = F.when(text.contains(pattern), F.lit(name)).otherwise(out)
    return out


def date_key(text: str | Column) -> Column:
    """``yyyymmdd`` integer of a date text with every space and hyphen removed.

    The date itself is not checked; text that is not eight digits gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    digits = F.translate(col, " -", "")
    return F.when(digits.rlike(r"^[0-9]{8}$"), digits.cast("int"))


# Right-closed four-month periods of 2017 over the yyyymmdd key: (lower, upper, label).
QUADRIMESTER_EDGES = [(20170100, 20170500, 1), (20170500, 20170900, 2), (20170900, 20171230, 3)]


def right_closed_bins(col: Column, edges: list[tuple[float, float, int]]) -> Column:
    """Label of the right-closed bin ``lower < x <= upper`` holding ``col``, else NULL."""
    out = F.lit(None).cast("int")
    for lower, upper, label in reversed(edges):
        out = F.when((col > F.lit(lower)) & (col <= F.lit(upper)), F.lit(label)).otherwise(out)
    return out


def quadrimester(key: Column) -> Column:
    return right_closed_bins(key, QUADRIMESTER_EDGES)


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, 0 where it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def room_flags(bed: str = "bedroomcnt", bath: str = "bathroomcnt") -> dict[str, Column]:
    b, t = _num(bed), _num(bath)
    return {
        "three_bed_less": flag(b < 4),
        "four_bed_more": flag(b > 3),
        "twohalf_bath_less": flag(t < 3),
        "three_bath_more": flag(t >= 3),
    }
