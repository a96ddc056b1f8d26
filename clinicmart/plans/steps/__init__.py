"""Individual steps of the enrichment and mart builds, each runnable on its own.

Use them to debug a dashboard metric: each shows the effect of one rule on every row, isolated
from the rest of the pipeline. They call the same functions as the full builds.
"""
