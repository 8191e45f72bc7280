"""Business reports on current sales and historical star schema data."""
