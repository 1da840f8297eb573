"""Place text parsing.

The feed's ``place`` is free text such as ``7 km WNW of Cobb, CA``.  The stage
table splits it into ``region`` and ``place`` by three rules, the first that
matches winning (tests are case-sensitive):

1. contains ``" of "``: region is the text before the first ``" of "``, place
   the text between the first and second ``" of "`` (or to the end);
2. contains ``","``: region is the text after the last comma, place the text
   before the first comma;
3. otherwise region is ``Unknown`` and place is the input, unstripped.

Both parts of rules 1 and 2 are stripped of surrounding white space as
Python's ``str.strip`` does.  So ``region`` is usually a distance and
direction, not a region; this is intended and kept.  A NULL place gives
region ``Unknown`` and place NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: Unicode White_Space plus the
# four ASCII separators U+001C..U+001F.  Written as one regex class that both
# Java and RE2 accept.
STRIP_CLASS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
               "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
STRIP_PATTERN = f"^{STRIP_CLASS}+|{STRIP_CLASS}+$"

OF = " of "
UNKNOWN_REGION = "Unknown"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space the way ``str.strip`` does."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def place_region(place: Column) -> Column:
    """The ``region`` part of a raw place."""
    return (F.when(place.contains(OF), strip_text(F.split_part(place, F.lit(OF), F.lit(1))))
             .when(place.contains(","), strip_text(F.substring_index(place, ",", -1)))
             .otherwise(F.lit(UNKNOWN_REGION)))


def place_name(place: Column) -> Column:
    """The ``place`` part of a raw place."""
    return (F.when(place.contains(OF), strip_text(F.split_part(place, F.lit(OF), F.lit(2))))
             .when(place.contains(","), strip_text(F.substring_index(place, ",", 1)))
             .otherwise(place))


def parse_place(place: Column) -> Column:
    """``struct<region, place>`` of a raw place."""
    return F.struct(place_region(place).alias("region"), place_name(place).alias("place"))
