"""Reusable DataFrame transformations.

Rating operators use the columns ``user``, ``item`` and ``rating``; ids may be numeric or strings.
A *cell* is the single rating for a user-item pair, and a missing cell means "not rated".
"""
