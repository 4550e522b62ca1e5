"""Reusable DataFrame operators of the warehouse."""

from layerhouse.operators.dedup import keep_latest
from layerhouse.operators.frames import derive_validity, split_composite_key, trim_columns
from layerhouse.operators.heavy import heavy_hitters
from layerhouse.operators.history import current_rows, derive_validity_end
from layerhouse.operators.keys import KeyedFrame, add_surrogate_key
from layerhouse.operators.lookup import flag_known_keys, hot_keys, left_join_on_key, lookup_keys
from layerhouse.operators.ordered import has_hot_key, lead_within, rank_within

__all__ = [
    "KeyedFrame",
    "add_surrogate_key",
    "current_rows",
    "derive_validity",
    "derive_validity_end",
    "has_hot_key",
    "flag_known_keys",
    "heavy_hitters",
    "hot_keys",
    "keep_latest",
    "lead_within",
    "left_join_on_key",
    "lookup_keys",
    "rank_within",
    "split_composite_key",
    "trim_columns",
]
