"""Business reports on routes, airports, flights and passengers."""
