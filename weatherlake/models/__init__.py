"""Models fitted to historical weather data."""
