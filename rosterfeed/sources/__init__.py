"""Data sources and sinks: source tables, persisted tables, feed files and scratch space."""
