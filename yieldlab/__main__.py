"""Entry point for ``python -m yieldlab`` and for spark-submit."""

from yieldlab.cli import main

if __name__ == "__main__":
    main()
