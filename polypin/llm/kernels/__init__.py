"""The numpy steps that the corpus operators run inside their tasks."""
