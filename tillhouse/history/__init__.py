"""Historical queries: time travel, change feeds and timelines."""
