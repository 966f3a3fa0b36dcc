"""Investment analytics on cleaned listings, sales and weather data."""
