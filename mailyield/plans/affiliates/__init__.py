"""Affiliate jobs: monthly trends, health labels, revenue changes and shared IDs."""
