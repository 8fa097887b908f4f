"""Ingestion and validation of the raw inputs."""
