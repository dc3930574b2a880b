"""Reusable DataFrame transformations.

Operators do not read or write tables. They expect missing values to be null rather than NaN, as
returned by ``podiumcast.sources``.
"""
