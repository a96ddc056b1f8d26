"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Spark handles partitioning and shuffling, and each task processes its rows with NumPy in batches of
bounded size. The rest of the library does not depend on this package.
"""
