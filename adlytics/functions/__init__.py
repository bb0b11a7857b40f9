"""Column expressions shared by the jobs: event time, event-type matching,
JSON rendering, ratios and text predicates. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
