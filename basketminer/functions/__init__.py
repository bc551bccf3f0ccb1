"""Column expressions shared by the operators and jobs."""

from basketminer.functions.items import (
    clean_item,
    drop_trailing_cr,
    is_printable_itemset,
    level_line,
    percent_text,
    printed_key,
    rule_line,
    split_tokens,
    strip_token_spaces,
    wall_clock,
)

__all__ = [
    "clean_item",
    "drop_trailing_cr",
    "is_printable_itemset",
    "level_line",
    "percent_text",
    "printed_key",
    "rule_line",
    "split_tokens",
    "strip_token_spaces",
    "wall_clock",
]
