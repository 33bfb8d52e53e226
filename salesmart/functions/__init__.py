"""Column expressions: cell rules, keys, parsers and calendar attributes."""

from .calendar import calendar_columns, date_key
from .keys import packed_keys, surrogate_key, text_keys, uuid5, with_surrogate_key
from .parsing import (
    is_readable_quantity,
    money_overflows,
    parse_date,
    parse_money,
    parse_quantity,
    quantity_overflows,
    with_money,
    with_parsed_date,
    with_quantity,
)
from .text import NA_TOKENS, match_key, na_to_null, strip, title_case, words

__all__ = [
    "NA_TOKENS", "calendar_columns", "date_key", "is_readable_quantity",
    "match_key", "money_overflows", "na_to_null", "packed_keys", "parse_date", "parse_money", "parse_quantity",
    "quantity_overflows", "strip", "surrogate_key", "text_keys", "title_case", "uuid5", "with_money", "with_parsed_date",
    "with_quantity", "with_surrogate_key", "words",
]
