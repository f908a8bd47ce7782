"""DataFrame operators: staging (keep-first, per-extract checks, facts), code-table
lookups, aggregates and quality checks."""
