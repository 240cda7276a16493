"""Domain-independent DataFrame operators.

Each operator is designed for data skew: a hot key is distributed across many tasks without
affecting the result.
"""
