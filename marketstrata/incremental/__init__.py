"""Incremental table updates from batches of raw rows, rewriting only the affected month partitions.

Batches may be late, out of order or duplicated: the resulting tables still match a full rebuild.
"""
