"""Operators for preparing language-model training text, and the jobs built on them."""
