"""Column expressions shared by the operators."""

from tremorlake.functions.place import parse_place, place_name, place_region, strip_text
from tremorlake.functions.time import (
    epoch_ms_to_date, epoch_ms_to_second, epoch_ms_to_timestamp, event_date,
    format_day, format_file_day, format_stamp, lookback_window, window_epoch_bounds,
)
from tremorlake.functions.values import (
    clean, coordinate_or_zero, format_fixed2, html_escape, magnitude_class, usable,
)

__all__ = [
    "clean", "coordinate_or_zero", "epoch_ms_to_date", "epoch_ms_to_second",
    "epoch_ms_to_timestamp", "event_date", "format_day", "format_file_day",
    "format_fixed2", "format_stamp", "html_escape", "lookback_window",
    "magnitude_class", "parse_place", "place_name", "place_region", "strip_text",
    "usable", "window_epoch_bounds",
]
