"""Readers and writers: input tables, stored layers, raw files, databases and exports."""
