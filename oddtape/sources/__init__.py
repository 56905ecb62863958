"""Data sources and sinks: input files, the warehouse, databases and quote services."""
