"""Utilities for composing jobs from user-defined steps and stages."""
