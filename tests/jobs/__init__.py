"""Tests that compare each job with a brute-force reference implementation."""
