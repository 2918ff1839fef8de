"""DataFrame-to-DataFrame operators: bronze typing and checks, quality rules,
gold aggregates, dashboard measures, profiling, audit-log analysis and the
synthetic table generator."""
