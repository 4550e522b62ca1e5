"""Column-level expressions used by the silver and gold builds."""

from layerhouse.functions.cleanse import (
    decode_codes,
    fill_default,
    int_div,
    merge_synonyms,
    normalize_open_domain,
    null_future_dates,
    prefer_source,
    remove_separator,
    repair_amount,
    repair_unit_price,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_spaces,
)

__all__ = [
    "decode_codes",
    "fill_default",
    "int_div",
    "merge_synonyms",
    "normalize_open_domain",
    "null_future_dates",
    "prefer_source",
    "remove_separator",
    "repair_amount",
    "repair_unit_price",
    "split_category_id",
    "split_product_number",
    "strip_prefix",
    "strip_spaces",
]
