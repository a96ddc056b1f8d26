"""Models trained on the logs.

Each predictive model is trained only on data before a cutoff date and evaluated on the data that follows.
Training rows are pre-aggregated into weighted rows or sums, so iterative fitting never rescans a log.
"""
