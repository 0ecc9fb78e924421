"""Jobs: the warehouse built from raw tables, nightly runners, catalog, incremental refresh."""
