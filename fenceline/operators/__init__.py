"""Reusable DataFrame transformations: decoding, fitting, scoring, throttling and their skew-safe building blocks."""
