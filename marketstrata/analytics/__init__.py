"""Analytics on prices, news coverage and their relationship, built on the silver and gold models."""
