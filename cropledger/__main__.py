"""Entry point for ``python -m cropledger`` and ``spark-submit``."""

from cropledger.cli import main

if __name__ == "__main__":
    main()
