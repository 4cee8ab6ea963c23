"""Small numpy helpers that operators call inside tasks, on one bounded batch at a time."""
