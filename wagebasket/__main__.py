"""Entry point for ``python -m wagebasket`` and ``spark-submit``."""

from wagebasket.cli import main

if __name__ == "__main__":
    main()
