"""Dashboard serving layer: single-ticker pages and metrics across all tickers."""
