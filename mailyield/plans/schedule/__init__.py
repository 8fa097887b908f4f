"""Schedule validation and reconciliation against actual sends."""
