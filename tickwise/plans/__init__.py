"""Table-level jobs: read stored tables, compose operators, return a DataFrame.

Each public function takes ``(spark, base_dir, **params)``; ``base_dir`` holds
one Parquet dataset per table. Data-derived defaults (such as "the latest
date") are scalar subqueries inside the plan, never values collected to the
Spark driver.
"""
