"""Reusable DataFrame operators.

- ``columns``: projections, casts, recodes, derived columns.
- ``cleaning``: missing-value filters and fills.
- ``profile``: one-scan column profiles.
- ``quantiles``: approximate and exact group quantiles.
- ``joins``: size-checked broadcast joins and the two-key lookup.
- ``ordering``: sorts, positions, limits and random splits.
- ``features``: vector assembly, indexing, scaling, encoding, chi-square selection.
- ``models``: boosted trees, elastic net, cross-validation, scoring.
"""
