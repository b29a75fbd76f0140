"""Statistical models of outages, sites, tickets and device records."""
