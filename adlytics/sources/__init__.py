"""Readers and writers: event files, JSON event lines, catalogue seeds and
the versioned table store."""
