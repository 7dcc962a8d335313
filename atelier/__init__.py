"""atelier: retail analytics for an online clothing shop, built on Spark DataFrames.

The library types the shop's raw staging exports (customers, products, orders and
order lines), keeps only rows that pass fixed typing rules, and answers the shop's
business questions -- revenue, profit, rankings, cohorts, shares, streaks -- as lazy
DataFrame plans that Catalyst optimises and Spark runs at cluster scale.

Packages:
    functions  column expressions: strict text typing, money measures, exact ratios
    sources    staging schemas, CSV and Parquet readers, defaults, typed load, data checks
    operators  reusable relational patterns: top-k, distributed ranks, chains, pairs
    plans      the analyses, one function per question, plus jobs taking (spark, root)
    streaming  incremental versions of the totals fed by arriving order lines
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
