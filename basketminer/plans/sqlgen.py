"""Reference SQL (DuckDB dialect) for checking the mining jobs.

The statements count itemsets with plain self-joins of (basket, item) rows and
enumerate rule splits with bit masks, sharing no code with the Spark plans, so
a test can compare the two. Each job module builds its statements from these
helpers into top-level constants beside the job.

A basket source is a SELECT giving ``basket`` and ``item`` columns (plus
``pos`` for positional counting), and a parameter source is a SELECT giving
``n`` (number of baskets) and ``m`` (count threshold).
"""

from __future__ import annotations


def _levels_distinct(max_size: int) -> list[str]:
    ctes = [
        "c1 AS (SELECT [item] AS itemset, count(*) AS support_count FROM bi GROUP BY item)",
        "f1 AS (SELECT itemset, 1 AS k, support_count FROM c1 WHERE support_count > (SELECT m FROM params))",
        "fi AS (SELECT bi.basket, bi.item FROM bi JOIN f1 ON f1.itemset[1] = bi.item)",
    ]
    for k in range(2, max_size + 1):
        aliases = [f"t{i}" for i in range(1, k + 1)]
        joins = " ".join(
            f"JOIN fi {aliases[i]} ON {aliases[i]}.basket = t1.basket AND {aliases[i - 1]}.item < {aliases[i]}.item"
            for i in range(1, k))
        items = ", ".join(f"{a}.item" for a in aliases)
        ctes.append(f"c{k} AS (SELECT [{items}] AS itemset, count(*) AS support_count FROM fi t1 {joins} GROUP BY 1)")
        ctes.append(f"f{k} AS (SELECT itemset, {k} AS k, support_count FROM c{k} "
                    f"WHERE support_count > (SELECT m FROM params))")
    return ctes


def _subset_checks(k: int) -> str:
    checks = []
    for j in range(1, k + 1):
        subset = f"list_concat(itemset[1:{j - 1}], itemset[{j + 1}:{k}])"
        checks.append(f"{subset} IN (SELECT itemset FROM f{k - 1})")
    return " AND ".join(checks)


def _levels_positional(max_size: int) -> list[str]:
    ctes = [
        "c1 AS (SELECT [item] AS itemset, count(*) AS support_count FROM bi GROUP BY item)",
        "f1 AS (SELECT itemset, 1 AS k, support_count FROM c1 WHERE support_count > (SELECT m FROM params))",
    ]
    for k in range(2, max_size + 1):
        aliases = [f"t{i}" for i in range(1, k + 1)]
        joins = " ".join(
            f"JOIN bi {aliases[i]} ON {aliases[i]}.basket = t1.basket AND {aliases[i - 1]}.pos < {aliases[i]}.pos"
            for i in range(1, k))
        items = ", ".join(f"{a}.item" for a in aliases)
        ctes.append(f"c{k} AS (SELECT [{items}] AS itemset, count(*) AS support_count FROM bi t1 {joins} GROUP BY 1)")
        ctes.append(f"f{k} AS (SELECT itemset, {k} AS k, support_count FROM c{k} "
                    f"WHERE support_count > (SELECT m FROM params) AND {_subset_checks(k)})")
    return ctes


def itemset_ctes(baskets: str, params: str, max_size: int, positional: bool = False) -> str:
    """CTE text ending in ``freq(itemset, k, support_count)``, the frequent itemsets."""
    levels = _levels_positional(max_size) if positional else _levels_distinct(max_size)
    union = " UNION ALL ".join(f"SELECT * FROM f{k}" for k in range(1, max_size + 1))
    return ",\n".join([f"bi AS ({baskets})", f"params AS ({params})", *levels, f"freq AS ({union})"])


def frequent_itemsets_sql(baskets: str, params: str, max_size: int, positional: bool = False) -> str:
    return f"WITH {itemset_ctes(baskets, params, max_size, positional)}\nSELECT itemset, k, support_count FROM freq"


def rule_ctes(sizes: tuple[int, ...] | None = None) -> str:
    """CTE text, to follow ``itemset_ctes``, ending in ``rules`` with every split and its measures."""
    seed = "k >= 2" if sizes is None else f"k IN ({', '.join(str(s) for s in sizes)})"
    return f""",
masks AS (SELECT itemset, k, support_count, unnest(range(1, (1 << len(itemset)) - 1)) AS mask
          FROM freq WHERE {seed}),
splits AS (SELECT itemset, k, support_count,
                  list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
                  list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
           FROM masks),
rules AS (SELECT s.itemset, s.k, s.antecedent, s.consequent, s.support_count,
                 a.support_count AS antecedent_count, c.support_count AS consequent_count,
                 s.support_count::DOUBLE / a.support_count AS confidence,
                 (s.support_count::DOUBLE * (SELECT n FROM params)) / (a.support_count::DOUBLE * c.support_count)
                     AS lift,
                 s.support_count::DOUBLE / (SELECT n FROM params) AS support
          FROM splits s JOIN freq a ON a.itemset = s.antecedent JOIN freq c ON c.itemset = s.consequent)"""


def rules_sql(baskets: str, params: str, max_size: int, columns: str, where: str = "TRUE",
              sizes: tuple[int, ...] | None = None) -> str:
    return (f"WITH {itemset_ctes(baskets, params, max_size)}{rule_ctes(sizes)}\n"
            f"SELECT {columns} FROM rules WHERE {where}")


def segmented_itemset_ctes(baskets: str, params: str, max_size: int) -> str:
    """Like ``itemset_ctes`` for populations split by a ``seg`` column.

    The basket source gives ``seg, basket, item`` (basket keys unique across
    segments) and the parameter source ``seg, n, m``. Ends in
    ``freq(seg, itemset, k, support_count)``.
    """
    ctes = [
        f"bi AS ({baskets})",
        f"params AS ({params})",
        "c1 AS (SELECT seg, [item] AS itemset, count(*) AS support_count FROM bi GROUP BY seg, item)",
        "f1 AS (SELECT c.seg, c.itemset, 1 AS k, c.support_count FROM c1 c JOIN params p ON p.seg = c.seg "
        "WHERE c.support_count > p.m)",
        "fi AS (SELECT bi.seg, bi.basket, bi.item FROM bi JOIN f1 ON f1.seg = bi.seg AND f1.itemset[1] = bi.item)",
    ]
    for k in range(2, max_size + 1):
        aliases = [f"t{i}" for i in range(1, k + 1)]
        joins = " ".join(
            f"JOIN fi {aliases[i]} ON {aliases[i]}.basket = t1.basket AND {aliases[i - 1]}.item < {aliases[i]}.item"
            for i in range(1, k))
        items = ", ".join(f"{a}.item" for a in aliases)
        ctes.append(f"c{k} AS (SELECT t1.seg, [{items}] AS itemset, count(*) AS support_count "
                    f"FROM fi t1 {joins} GROUP BY 1, 2)")
        ctes.append(f"f{k} AS (SELECT c.seg, c.itemset, {k} AS k, c.support_count FROM c{k} c "
                    f"JOIN params p ON p.seg = c.seg WHERE c.support_count > p.m)")
    union = " UNION ALL ".join(f"SELECT * FROM f{k}" for k in range(1, max_size + 1))
    return ",\n".join([*ctes, f"freq AS ({union})"])


def segmented_rule_ctes(sizes: tuple[int, ...] | None = None) -> str:
    """Rule CTEs following ``segmented_itemset_ctes``: ``rules`` with ``seg`` and per-segment measures."""
    seed = "k >= 2" if sizes is None else f"k IN ({', '.join(str(s) for s in sizes)})"
    return f""",
masks AS (SELECT seg, itemset, k, support_count, unnest(range(1, (1 << len(itemset)) - 1)) AS mask
          FROM freq WHERE {seed}),
splits AS (SELECT seg, itemset, k, support_count,
                  list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
                  list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
           FROM masks),
rules AS (SELECT s.seg, s.itemset, s.k, s.antecedent, s.consequent, s.support_count,
                 a.support_count AS antecedent_count, c.support_count AS consequent_count,
                 s.support_count::DOUBLE / a.support_count AS confidence,
                 (s.support_count::DOUBLE * p.n) / (a.support_count::DOUBLE * c.support_count) AS lift
          FROM splits s JOIN freq a ON a.seg = s.seg AND a.itemset = s.antecedent
          JOIN freq c ON c.seg = s.seg AND c.itemset = s.consequent
          JOIN params p ON p.seg = s.seg)"""
