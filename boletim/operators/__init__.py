"""DataFrame-to-DataFrame logic: gold rules, the outcome table, reports,
quality checks and enrollment versions."""
