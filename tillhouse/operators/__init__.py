"""Reusable DataFrame transformations with no retail-specific logic.

Each is designed for skewed inputs, where a single key may account for a large share of all rows.
"""
