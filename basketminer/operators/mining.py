"""Level-wise frequent itemset mining (Apriori) as DataFrame passes.

Level 1 counts items. Level k expands each basket into k-combinations, one
item per step, and after every step semi-joins the prefix with the frequent
itemsets of that size, so an infrequent prefix is never extended. At the last
step every other (k-1)-subset is checked against level k-1 before counting, so
the partial aggregate only sees candidates that can still be frequent. Each
level is materialized and measured: its row count ends the loop when it is
empty and its size decides whether the next pass broadcasts it.

When the previous level is too large to broadcast, checking every combination in
every basket against it would shuffle them all. Then the candidates come first: the
level is joined with itself, and only what results is looked for in the baskets.

Candidates are taken from the baskets by position, so the same code counts
baskets of distinct items (each itemset once per basket) and baskets that keep
repeated items (each choice of positions once, as the counting job of the
classic MapReduce formulation does).

Very wide baskets are the skew of this job: one basket of w items yields
C(w, k) combinations from a single row. Baskets wider than ``WIDE_BASKET`` are
therefore spread over all tasks after their first expansion step, so no single
task has to extend all prefixes of a wide basket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.combinations import extend_prefixes, start_prefixes
from basketminer.operators.counting import filter_min_support, item_counts, itemset_counts
from basketminer.operators.pruning import drop_position, prune_candidates, semi_join_on
from basketminer.runtime import Sized, broadcast_budget, frame, keep, materialize_sized

WIDE_BASKET = 64

# Candidates beyond the broadcast budget are counted in up to so many parts, each in an expansion of its own.
MOST_PARTS = 16

# Baskets are trimmed to their frequent items after level 1 when fewer than
# this share of all basket entries are frequent items.
TRIM_BELOW_SHARE = 0.9

Level = DataFrame | Sized


def _prefix_level(levels: Mapping[int, Level], j: int, k: int, seg: list[str]) -> Level | None:
    """The table that a j-item prefix of a k-candidate must belong to."""
    if j in levels:
        return levels[j]
    previous = levels.get(k - 1)
    if previous is None or j >= k - 1:
        return None
    prefixes = frame(previous).select(*seg, F.slice("itemset", 1, j).alias("itemset")).distinct()
    if isinstance(previous, Sized):
        # Distinct prefixes of a level are never larger than the level itself.
        return Sized(prefixes, previous.rows, previous.bytes)
    return prefixes


def _spread_wide(rows: DataFrame, seg: list[str]) -> DataFrame:
    """Redistributes the prefix rows of wide baskets over all tasks."""
    wide = F.size("rest") + F.size("prefix") > WIDE_BASKET
    narrow_rows = rows.where(~wide)
    wide_rows = rows.where(wide).repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return narrow_rows.unionByName(wide_rows)


def trim_to_frequent(source: DataFrame, level1: Sized) -> DataFrame | None:
    """Baskets without their infrequent items, or None when trimming would not pay.

    An itemset holding an infrequent item is never frequent, so dropping those
    items from every basket changes no count at higher levels while it shrinks
    the combinations each pass enumerates. Only baskets of distinct items are
    trimmed (a hash-based ``array_intersect``). The frequent items reach every task as one value of an
    uncorrelated scalar subquery, only when level 1 is measured under the
    broadcast budget and when a measured share of the entries would go.
    """
    if level1.empty or level1.bytes > broadcast_budget(source.sparkSession):
        return None
    stats = source.agg(F.sum(F.size("items")).alias("total"),
                       F.sum(F.size(F.array_distinct("items"))).alias("distinct")).first()
    total = int(stats["total"] or 0)
    kept = int(level1.df.agg(F.sum("support_count")).first()[0] or 0)
    if total == 0 or kept >= TRIM_BELOW_SHARE * total:
        return None
    if int(stats["distinct"] or 0) != total:
        # Baskets with repeated items would need an entry-by-entry membership
        # test, which costs more than the combinations it saves.
        return None
    frequent = level1.df.select(F.collect_list(F.element_at("itemset", 1))).scalar()
    carried = [c for c in source.columns if c != "items"]
    with_set = source.select(*carried, "items", frequent.alias("_frequent"))
    items = F.array_sort(F.array_intersect("items", "_frequent"))
    return keep(with_set.select(*carried, items.alias("items")).where(F.size("items") >= 2))


def has_wide_baskets(baskets: DataFrame, items_col: str = "items") -> bool:
    """True when some basket is wider than ``WIDE_BASKET`` (one small aggregate)."""
    widest = baskets.agg(F.max(F.size(items_col))).first()[0]
    return widest is not None and widest > WIDE_BASKET


def prefix_combinations(baskets: DataFrame, levels: Mapping[int, Level], k: int, items_col: str = "items",
                        segment_cols: Sequence[str] = (), keep_cols: Sequence[str] = (),
                        spread_wide: bool = True) -> DataFrame:
    """k-combinations of each basket whose every prefix of size j < k is in level j.

    Levels that are missing are skipped (or replaced by the prefixes of level
    k-1). Returns ``keep_cols``, ``segment_cols`` and ``itemset``. Callers
    that measured the baskets and found none wider than ``WIDE_BASKET`` pass
    ``spread_wide=False`` to leave out the redistribution step.
    """
    seg = list(segment_cols)
    carried = list(dict.fromkeys(list(keep_cols) + seg))
    rows = start_prefixes(baskets, k, carried, items_col)
    for j in range(1, k + 1):
        rows = extend_prefixes(rows, k - j, carried)
        if j == 1 and k > 1 and spread_wide:
            rows = _spread_wide(rows, seg)
        level = _prefix_level(levels, j, k, seg) if j < k else None
        if level is not None:
            rows = semi_join_on(rows, F.col("prefix"), level, seg)
    return rows.select(*carried, F.col("prefix").alias("itemset"))


def candidate_occurrences(baskets: DataFrame, levels: Mapping[int, Level], k: int, items_col: str = "items",
                          segment_cols: Sequence[str] = (), spread_wide: bool = True) -> DataFrame:
    """One row per basket and k-combination whose (k-1)-subsets are all in level k-1.

    ``levels`` maps sizes to frequent itemset tables; level k-1 is required,
    lower levels only speed up pruning.
    """
    if k < 2:
        raise ValueError("candidates start at k = 2; level 1 is item_counts")
    if k - 1 not in levels:
        raise ValueError(f"level {k - 1} is needed to prune level {k}")
    candidates = prefix_combinations(baskets, levels, k, items_col, segment_cols, spread_wide=spread_wide)
    return prune_candidates(candidates, levels[k - 1], k, skip_last=True, segment_cols=segment_cols)


def joined_candidates(previous: DataFrame, k: int, segment_cols: Sequence[str] = ()) -> DataFrame:
    """The k-itemsets (k of 3 or more) whose (k-1)-subsets are all in the previous level.

    Two itemsets that differ in their last item only are joined to one. Repeated
    items stay possible: an itemset also joins with itself.
    """
    seg = list(segment_cols)
    ends = previous.select(*seg, F.slice("itemset", 1, k - 2).alias("_begin"), F.element_at("itemset", -1).alias("_last"))
    longer = ends.join(ends.withColumnRenamed("_last", "_next"), [*seg, "_begin"]).where("_last <= _next")
    found = longer.select(*seg, F.concat("_begin", F.array("_last", "_next")).alias("itemset"))
    # The joined two are the subsets without the last item and the last but one.
    for j in range(1, k - 1):
        found = semi_join_on(found, drop_position("itemset", j, k), previous, seg)
    return found


def wanted_occurrences(baskets: DataFrame, wanted: Sized, k: int, segment_cols: Sequence[str] = (),
                       items_col: str = "items", spread_wide: bool = True) -> DataFrame:
    """Occurrences of the given k-itemsets; baskets are expanded along the itemsets' own beginnings only."""
    seg = list(segment_cols)
    begins = {j: Sized(wanted.df.select(*seg, F.slice("itemset", 1, j).alias("itemset")).distinct(), wanted.rows, wanted.bytes)
              for j in range(1, k)}
    held = prefix_combinations(baskets, begins, k, items_col, seg, spread_wide=spread_wide)
    return semi_join_on(held, F.col("itemset"), wanted, seg)


def _beyond_budget(level: Level) -> bool:
    return isinstance(level, Sized) and level.bytes > broadcast_budget(level.df.sparkSession)


def _count_beyond_budget(baskets: DataFrame, levels: Mapping[int, Level], k: int, count_above: int | Level, items_col: str,
                         seg: list[str], spread_wide: bool) -> DataFrame:
    """Counts above the threshold for a level whose previous one can't be broadcast."""
    budget = broadcast_budget(baskets.sparkSession)
    if k > 2 and budget > 0:
        candidates = materialize_sized(joined_candidates(frame(levels[k - 1]), k, seg))
        parts = candidates.bytes // budget + 1
        if parts <= MOST_PARTS:
            part = F.pmod(F.xxhash64(F.slice("itemset", 1, k - 1)), F.lit(parts))
            counts = [itemset_counts(wanted_occurrences(
                baskets, Sized(candidates.df.where(part == p), candidates.rows // parts, candidates.bytes // parts), k, seg,
                items_col, spread_wide), seg) for p in range(parts)]
            return filter_min_support(reduce(DataFrame.unionByName, counts), count_above, seg)
    # Still too many: count first, which adds up within each task, and check the few itemsets above the threshold.
    small = {j: level for j, level in levels.items() if j < k - 1 and not _beyond_budget(level)}
    held = prefix_combinations(baskets, small, k, items_col, seg, spread_wide=spread_wide)
    return prune_candidates(filter_min_support(itemset_counts(held, seg), count_above, seg), levels[k - 1], k, segment_cols=seg)


def next_level(baskets: DataFrame, previous: Level | Mapping[int, Level], k: int,
               count_above: int | Level, items_col: str = "items", segment_cols: Sequence[str] = (),
               spread_wide: bool = True) -> DataFrame:
    """One mining pass: level k from the baskets and level k-1.

    ``previous`` is level k-1, or a mapping of every level mined so far.
    """
    seg = list(segment_cols)
    levels = dict(previous) if isinstance(previous, Mapping) else {k - 1: previous}
    if _beyond_budget(levels[k - 1]):
        counts = _count_beyond_budget(baskets, levels, k, count_above, items_col, seg, spread_wide)
    else:
        occurrences = candidate_occurrences(baskets, levels, k, items_col, seg, spread_wide=spread_wide)
        counts = filter_min_support(itemset_counts(occurrences, seg), count_above, seg)
    return counts.select(
        *seg, "itemset", F.lit(k).alias("k"), "support_count")


def mine_levels(baskets: DataFrame, count_above: int | Level, max_size: int | None = 4,
                items_col: str = "items", start: Mapping[int, Level] | None = None,
                segment_cols: Sequence[str] = ()) -> dict[int, Sized]:
    """Mines level after level and returns every level, materialized and measured.

    Mining stops after ``max_size`` levels (``None``: no cap) or at the first
    empty level, which cannot change the result. ``start`` resumes from levels
    that were already mined, which are then not recomputed. ``count_above``
    is one threshold, or a table of per-segment thresholds.
    """
    seg = list(segment_cols)
    levels: dict[int, Sized] = {}
    for size, level in sorted((start or {}).items()):
        levels[size] = level if isinstance(level, Sized) else materialize_sized(level)
    if sorted(levels) != list(range(1, len(levels) + 1)):
        raise ValueError("saved levels must be 1..n without gaps")
    # Cached once: every pass scans it. (Passes skip baskets too narrow for
    # them, so empty baskets may stay in.) A cache of the caller's stays.
    wanted = [*seg, "items"]
    projected = baskets if baskets.columns == wanted else baskets.select(*seg, F.col(items_col).alias("items"))
    level = projected.storageLevel
    own = not (level.useMemory or level.useDisk)
    source = keep(projected) if own else projected
    try:
        if 1 not in levels:
            counts = item_counts(source, segment_cols=seg)
            levels[1] = materialize_sized(filter_min_support(counts, count_above, seg))
        k = max(levels) + 1
        spread = None
        while (max_size is None or k <= max_size) and not levels[k - 1].empty:
            if spread is None:
                trimmed = None if seg else trim_to_frequent(source, levels[1])
                spread = has_wide_baskets(trimmed if trimmed is not None else source)
                if trimmed is not None:
                    if own:
                        source.unpersist()
                    source, own = trimmed, True
            level = next_level(source, levels, k, count_above, segment_cols=seg, spread_wide=spread)
            levels[k] = materialize_sized(level)
            k += 1
    finally:
        if own:
            source.unpersist()
    return levels


def mine_counted(baskets: DataFrame, divisor: int, max_size: int | None = 4, items_col: str = "items"
                 ) -> tuple[dict[int, Sized], int]:
    """Mines with m = floor(N / divisor), N counted on the same cached basket table."""
    source = keep(baskets.select(F.col(items_col).alias("items")))
    try:
        n = source.count()
        return mine_levels(source, n // divisor, max_size), n
    finally:
        source.unpersist()


def mine_windows(baskets: DataFrame, windows: DataFrame, divisor: int, max_size: int = 4) -> dict[int, Sized]:
    """The levels of every window, each with its own m = floor(N / divisor); column ``window`` tells them apart.

    ``baskets`` has ``part`` and ``items`` (distinct ones); ``windows`` lists the
    parts of each window, such as the months of a half-year, and is broadcast.
    Windows may overlap: a basket is expanded once a level, for all of them, and
    its part's counts are added up for each. An itemset frequent in a window has
    frequent subsets there, so candidates need subsets that are frequent in any.
    """
    source = keep(baskets.join(F.broadcast(windows.select("part").distinct()), "part", "left_semi").select("part", "items"))
    cached = [source]
    windows = F.broadcast(windows)
    levels: dict[int, Sized] = {}
    known: dict[int, Level] = {}
    try:
        sizes = source.groupBy("part").agg(F.count(F.lit(1)).alias("n")).join(windows, "part")
        above = materialize_sized(sizes.groupBy("window").agg(F.expr(f"sum(n) div {divisor}").alias("count_above")))
        counts = item_counts(source, segment_cols=["part"])
        for k in range(1, max_size + 1):
            if k > 1:
                held = prefix_combinations(source, known, k, keep_cols=["part"], spread_wide=spread)
                if k - 1 in known:
                    held = prune_candidates(held, known[k - 1], k, skip_last=True)
                counts = itemset_counts(held, ["part"])
            total = counts.join(windows, "part").groupBy("window", "itemset").agg(F.sum("support_count").alias("support_count"))
            levels[k] = materialize_sized(filter_min_support(total, above, ["window"]).select(
                "window", "itemset", F.lit(k).alias("k"), "support_count"))
            if levels[k].empty:
                break
            found = materialize_sized(levels[k].df.select("itemset").distinct())
            if k == 1:
                found = materialize_sized(semi_join_on(item_counts(source), F.col("itemset"), found))
                trimmed = trim_to_frequent(source, found)
                if trimmed is not None:
                    source = trimmed
                    cached.append(source)
                spread = has_wide_baskets(source)
            # Without a level too large to broadcast, more is counted, but the thresholds leave the same.
            if not _beyond_budget(found):
                known[k] = found
    finally:
        for table in cached:
            table.unpersist()
    return levels


def union_levels(levels: Mapping[int, Sized], segment_cols: Sequence[str] = ()) -> Sized:
    """All levels as one itemset table, with the summed size."""
    frames = [levels[k].df.select(*segment_cols, "itemset", F.col("k").cast("int").alias("k"), "support_count")
              for k in sorted(levels)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return Sized(out, sum(lv.rows for lv in levels.values()), sum(lv.bytes for lv in levels.values()))


def frequent_itemsets_sized(baskets: DataFrame, count_above: int | Level, max_size: int | None = 4,
                            items_col: str = "items", segment_cols: Sequence[str] = ()) -> Sized:
    levels = mine_levels(baskets, count_above, max_size, items_col, segment_cols=segment_cols)
    return union_levels(levels, segment_cols)


def frequent_itemsets(baskets: DataFrame, count_above: int | Level, max_size: int | None = 4,
                      items_col: str = "items", segment_cols: Sequence[str] = ()) -> DataFrame:
    """Every itemset of 1 to ``max_size`` items held by more than ``count_above`` baskets.

    Columns: the segment columns, ``itemset array<string>`` (sorted),
    ``k int``, ``support_count bigint``.
    """
    return frequent_itemsets_sized(baskets, count_above, max_size, items_col, segment_cols).df
