"""Reusable, domain-agnostic DataFrame operators that return exact results even on heavily skewed data."""
