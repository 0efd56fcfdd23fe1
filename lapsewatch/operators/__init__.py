"""Analyses over accounts and their current orders."""
