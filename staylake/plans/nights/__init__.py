"""Calendar-based metrics: bookings, revenue, and day-of-week and seasonal price trends."""
