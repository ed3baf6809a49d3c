"""Clients, contracts and stored predictions: reports, changes, pricing and privacy."""
