"""Schema-validated readers and idempotent writers."""
