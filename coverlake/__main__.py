"""Entry point for ``python -m coverlake`` and ``spark-submit``."""

from coverlake.cli import main

if __name__ == "__main__":
    main()
