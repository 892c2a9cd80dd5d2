"""Batch jobs. Each reads the source tables, applies operators and writes the result to a warehouse.

Jobs that take ``Books`` automatically include the facts loaded into the warehouse.
All jobs are idempotent: a rerun never duplicates facts or changes results.
"""
