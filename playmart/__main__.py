"""Entry point for ``python -m playmart`` and for ``spark-submit``."""

from playmart.cli import main

if __name__ == "__main__":
    main()
