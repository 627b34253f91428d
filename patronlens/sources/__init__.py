"""Data sources and sinks: input tables, CSV files, output tables and temporary storage."""
