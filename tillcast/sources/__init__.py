"""Data sources and sinks: input tables, text files and output tables."""
