"""Operators that prepare, clean and measure language-model training text."""
