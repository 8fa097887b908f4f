"""Inventory, performance and usage reports for the custom content catalog."""
