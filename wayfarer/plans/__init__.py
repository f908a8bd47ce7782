"""Jobs built from the operators: the monthly reports, analyses of facts and kept lines,
raw-extract audits, temperature analyses, models, and the monthly cycle and backfill."""
