"""Tables that are updated incrementally with each delivery (input batch) instead of being rebuilt.

Late-arriving deliveries are always accepted, and merges are idempotent.
"""
