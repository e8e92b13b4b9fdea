"""Market structure plans: dashboard tables, host analysis and price premiums."""
