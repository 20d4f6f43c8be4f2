"""Data sources and sinks: the call feed, boundary files, input tables and the warehouse."""
