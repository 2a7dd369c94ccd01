"""Skew-resistant joins, rankings and running totals."""
