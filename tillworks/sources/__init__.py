"""Data sources and sinks: input tables, the lake, chat models and test data."""
