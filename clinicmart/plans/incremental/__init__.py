"""Tables that are updated incrementally, without reprocessing earlier loads.

Loads are atomic and idempotent: each has an id, and a load that was already applied is skipped.
"""
