"""Exact, skew-resistant versions of operations that would otherwise process an entire group in one task."""
