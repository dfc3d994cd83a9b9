"""Statistical models fitted to flow records."""
