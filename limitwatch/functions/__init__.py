"""Shared column expressions, campaign codes and business rules."""
