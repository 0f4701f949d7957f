"""Reports on the denormalised table of cleaned claims.

These reports feed dashboards, so unless stated otherwise they drop rows with a null grouping key
and return 0 for a sum with no values. Most also accept pre-aggregated claims; see :mod:`.pooling`.
"""
