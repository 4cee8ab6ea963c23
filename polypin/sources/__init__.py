"""Readers and writers: input tables, polygon layers, shapefiles, TSV and stored results."""
