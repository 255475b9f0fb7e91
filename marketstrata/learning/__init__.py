"""Spark ML models trained on prices and news. Training and scoring both run on the executors."""
