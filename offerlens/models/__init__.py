"""Statistical models of prices, demand and host behaviour."""
