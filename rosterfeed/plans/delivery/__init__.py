"""Settings, delivery and reconciliation for the workforce and student feeds."""
