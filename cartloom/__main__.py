"""Entry point for ``python -m cartloom`` and ``spark-submit``."""

from cartloom.cli import main

if __name__ == "__main__":
    main()
