"""Statistical models over rates and orders."""
