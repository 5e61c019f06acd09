"""Reusable DataFrame operators.

Each operator takes and returns DataFrames and adds no action of its own
unless its docstring says so (the size-checked broadcast counts the small
side once).
"""
