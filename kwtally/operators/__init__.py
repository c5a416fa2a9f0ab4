"""Chainable DataFrame transformations: tokens, counts, rankings, line facts, sketches, size checks."""
