"""Relational operators that stay parallel under data skew.

They are domain-agnostic: each takes DataFrames and column names.
"""
