"""Stateless, row-wise column expressions that require no shuffle."""
