"""Generic distributed DataFrame operators, independent of any specific table."""
