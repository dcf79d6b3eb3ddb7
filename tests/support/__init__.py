"""Test data builders and brute-force reference implementations for computing expected results."""
