"""Patient registry, visits and care plans: surrogate keys, details, schedules, entity resolution and sampling."""
