"""Marketing plans, reported results and revenue by channel."""
