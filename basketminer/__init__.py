"""Market-basket analysis on Spark DataFrames.

The package turns transaction data into baskets (arrays of items), mines the
itemsets that occur in more than a given number of baskets, level by level,
and derives association rules scored by support, confidence and lift.

Layout:

* ``functions`` - column expressions (tokenizing, cleaning, printing).
* ``sources`` - readers and writers for tables and the level/rule text formats.
* ``operators`` - DataFrame-to-DataFrame building blocks of the mining job.
* ``plans`` - complete jobs over the retail, order and basket-file tables.
* ``streaming`` - Structured Streaming jobs over the cart event stream.
"""

from basketminer.operators.baskets import baskets_from_rows, canonicalize_baskets
from basketminer.operators.combinations import basket_combinations
from basketminer.operators.counting import (
    filter_min_support,
    item_counts,
    itemset_counts,
)
from basketminer.operators.measures import relative_support
from basketminer.operators.mining import frequent_itemsets, next_level
from basketminer.operators.pruning import prune_candidates
from basketminer.operators.rules import (
    association_rules,
    filter_min_confidence,
    rule_confidence,
    rule_lift,
    rule_splits,
    select_levels,
)
from basketminer.sources.text import read_baskets, read_itemset_levels
from basketminer.sources.sinks import write_itemset_levels, write_rules

__all__ = [
    "association_rules",
    "basket_combinations",
    "baskets_from_rows",
    "canonicalize_baskets",
    "filter_min_confidence",
    "filter_min_support",
    "frequent_itemsets",
    "item_counts",
    "itemset_counts",
    "next_level",
    "prune_candidates",
    "read_baskets",
    "read_itemset_levels",
    "relative_support",
    "rule_confidence",
    "rule_lift",
    "rule_splits",
    "select_levels",
    "write_itemset_levels",
    "write_rules",
]
