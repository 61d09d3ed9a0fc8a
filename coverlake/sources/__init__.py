"""Data sources and sinks: input tables, CSV files, the warehouse and scratch space."""
