"""Reference SQL (DuckDB dialect) stating what the queries compute, used to test them."""
