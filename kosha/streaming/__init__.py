"""The stateless cleaners applied to streaming sources."""
