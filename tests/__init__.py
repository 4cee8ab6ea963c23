"""Test suite for polypin."""
