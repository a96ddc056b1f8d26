"""Patient behaviour analytics: clinic history, retention, treatment patterns and lifetime value."""
