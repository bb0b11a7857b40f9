"""Preparation of text for training language models: scoring, filtering,
deduplication, decontamination, chat formatting and packing."""
