"""The comparison job: annual figures, their charts, and reconciliation against published figures."""
