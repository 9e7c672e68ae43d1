"""Constraint checks, cleaning, reconciliation and feed monitoring."""
