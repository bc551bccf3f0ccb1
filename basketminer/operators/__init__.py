"""DataFrame operators of the mining job: baskets, combinations, counts,
pruning, mining passes, rule generation and measures."""
