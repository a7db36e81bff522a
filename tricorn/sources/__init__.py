"""Readers and writers: input tables, edge files, graph exports and versioned tables."""
