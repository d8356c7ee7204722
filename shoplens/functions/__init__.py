"""Column helpers: action kinds, id lists, percent text, time buckets and JSON rendering."""

from shoplens.functions.columns import (
    OTHER_LABEL,
    action_category_ids,
    action_kind,
    ceil_div,
    composite_key,
    epoch_millis_day,
    floor_multiple,
    format_percent,
    id_tokens,
    is_click,
    merge_count_maps,
    minute_label,
    minute_start,
    number_tokens,
    pairs_to_json,
    ratio,
    split_key,
    trimmed_tokens,
    wall_clock,
    wall_micros,
)

__all__ = [
    "OTHER_LABEL",
    "action_category_ids",
    "action_kind",
    "ceil_div",
    "composite_key",
    "epoch_millis_day",
    "floor_multiple",
    "format_percent",
    "id_tokens",
    "is_click",
    "merge_count_maps",
    "minute_label",
    "minute_start",
    "number_tokens",
    "pairs_to_json",
    "ratio",
    "split_key",
    "trimmed_tokens",
    "wall_clock",
    "wall_micros",
]
