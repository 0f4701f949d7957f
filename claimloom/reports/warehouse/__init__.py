"""Reports on the warehouse: the ``claims`` fact table, its dimensions and the error tickets.

Unless stated otherwise, they follow SQL null semantics: null keys form their own group, and a sum
with no values is null. IDs may be integers or strings.
"""
