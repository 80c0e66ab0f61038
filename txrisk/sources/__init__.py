"""Input readers with explicit schemas, and atomic output writers."""
