"""Poll, load and analyze current, forecast and historical weather data."""
