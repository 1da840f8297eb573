"""Measurement and display expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker colour classes by magnitude: below 2, below 4, otherwise.
GREEN, ORANGE, RED = "green", "orange", "red"


def clean(x: Column) -> Column:
    """NaN to NULL.  The old loader stored missing numbers as NaN."""
    return F.nanvl(x, F.lit(None).cast("double"))


def usable(x: Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def magnitude_class(magnitude: Column) -> Column:
    """Marker colour: green below 2.0, orange below 4.0, red otherwise.

    A NULL or NaN magnitude is red (NaN compares above every number).
    """
    return (F.when(magnitude < 2.0, F.lit(GREEN))
             .when(magnitude < 4.0, F.lit(ORANGE))
             .otherwise(F.lit(RED)))


def format_fixed2(x: Column) -> Column:
    """Exactly two decimals, rounding the exact binary value half to even.

    ``2.675`` gives ``2.67`` and ``0.125`` gives ``0.12``, as Python's ``%.2f``
    does; there are no thousands separators and no exponent, and a negative
    value keeps its sign when it rounds to zero.  NULL or NaN gives NULL.
    """
    return F.when(usable(x), F.call_function("format_number", x, F.lit("0.00")))


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` for HTML, ampersand first."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def coordinate_or_zero(coordinates: Column, index: int) -> Column:
    """Element ``index`` of a coordinate array, or 0.0 when the array is shorter.

    A NULL array counts as empty.  A null element stays NULL, so this is not
    ``coalesce(element, 0)``.
    """
    return F.when(F.coalesce(F.size(coordinates), F.lit(-1)) > index,
                  F.get(coordinates, index)).otherwise(F.lit(0.0))
