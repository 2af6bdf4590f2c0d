"""Analytics over the full observation and forecast history."""
