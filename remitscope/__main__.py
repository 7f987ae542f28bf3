"""CLI entry point for ``python -m remitscope`` and ``spark-submit``."""

from remitscope.cli import main

if __name__ == "__main__":
    main()
