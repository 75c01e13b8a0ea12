"""Composed plans: from landed tables to the final price, indicator and report tables."""
