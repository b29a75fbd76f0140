"""Schema-validated input readers and restart-safe output writers."""
