"""Reusable column expressions for building operators."""
