"""Number parsing and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the review files write it: optional minus, digits, and
# optionally a point followed by digits.  Nothing else, no spaces.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Veltkamp's splitting constant for doubles, 2^27 + 1.
_SPLITTER = 134217729.0


def is_decimal(text: Column) -> Column:
    """True when ``text`` is wholly a decimal number (null stays null)."""
    return text.rlike(DECIMAL_PATTERN)


def round_half_even(x: Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, halves to even, on its exact binary value.

    ``p = x * 10^scale`` is rounded by the multiplication, but its exact
    error ``e`` (so that ``x * 10^scale = p + e``) is recovered with an
    error-free product: Dekker's TwoProduct on a Veltkamp split of x.  When
    p is not exactly halfway between integers, p and the exact product round
    the same way; when it is, the sign of e decides, and only an exact
    midpoint goes to the even neighbour.  So 2.675 (binary 2.67499999...)
    gives 2.67 and 0.125 gives 0.12.  Plain double arithmetic only: it stays
    inside generated code, with no decimal conversion per row.
    """
    unit = F.lit(float(10 ** scale))
    p = x * unit
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    err = (hi * unit - p) + (x - hi) * unit
    low = F.floor(p).cast("double")
    frac = p - low
    up = (F.when(frac > 0.5, F.lit(True)).when(frac < 0.5, F.lit(False))
          .when(err > 0, F.lit(True)).when(err < 0, F.lit(False))
          .otherwise(F.pmod(low, F.lit(2.0)) != 0))
    return F.when(x.isNotNull(), F.when(up, low + F.lit(1.0)).otherwise(low) / unit)
