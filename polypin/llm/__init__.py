"""Operators that turn a web corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an
operator returns one row per input row, including duplicates and rows with null ids, and adds its
result columns. These overwrite input columns with the same names; all other columns pass through.
Null text is treated as empty, and empty input produces empty output.
"""
