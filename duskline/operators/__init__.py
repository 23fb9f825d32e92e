"""Reusable DataFrame transformations that tolerate skew: no key's rows have to fit in a single task."""
