"""Client device reports: footfall, visits, movements and return rates."""
