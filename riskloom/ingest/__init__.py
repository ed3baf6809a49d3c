"""Ingest external data (weather, news, health statistics, CSV files) into tables."""
