"""Relational building blocks: first row per key, top-k per group, size-checked
interval joins and the generic data-check operators."""
