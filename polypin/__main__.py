"""CLI entry point for ``python -m polypin`` and ``spark-submit``."""

from polypin.cli import main

if __name__ == "__main__":
    main()
