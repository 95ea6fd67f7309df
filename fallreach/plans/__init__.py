"""Analyses implemented as functions that take DataFrames and produce DataFrames or stored layers."""
