"""Performance reports for sends, offers, creatives and lists, regardless of profitability."""
