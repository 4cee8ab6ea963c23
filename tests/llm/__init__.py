"""Tests for the corpus operators. All texts, URLs and pages are synthetic."""
