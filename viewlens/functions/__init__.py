"""Column expressions: categories, file-name days, and the profile's row-level labels."""

from viewlens.functions.categories import (
    category_of,
    is_known_app,
    is_usable_contract,
    is_valid_record,
    label_of_type,
    type_of,
)
from viewlens.functions.dates import (
    calendar_of_mask,
    day_bit,
    day_masks,
    day_of_file,
    days_in_mask,
    days_in_masks,
    mask_blocks,
    parse_compact_date,
    recency,
)
from viewlens.functions.labels import most_watch, peak_duration, taste, taste_size, total_duration

__all__ = [
    "calendar_of_mask",
    "category_of",
    "day_bit",
    "day_masks",
    "day_of_file",
    "days_in_mask",
    "days_in_masks",
    "is_known_app",
    "is_usable_contract",
    "is_valid_record",
    "label_of_type",
    "mask_blocks",
    "most_watch",
    "parse_compact_date",
    "peak_duration",
    "recency",
    "taste",
    "taste_size",
    "total_duration",
    "type_of",
]
