"""Tests comparing each operator with a brute-force reference on small, purpose-built datasets."""
