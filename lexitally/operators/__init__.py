"""Reusable DataFrame transformations that compose with ``DataFrame.transform``."""
