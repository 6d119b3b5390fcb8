"""Column-level helpers: money, text, patterns and distribution tails."""
