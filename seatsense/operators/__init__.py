"""DataFrame-to-DataFrame jobs over the booking tables."""
