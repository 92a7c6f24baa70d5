"""Entry point for ``python -m lidowatch`` and for ``spark-submit``."""

from lidowatch.cli import main

if __name__ == "__main__":
    main()
