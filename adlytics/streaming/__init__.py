"""Structured Streaming jobs that keep facts and reports current as event
files arrive."""
