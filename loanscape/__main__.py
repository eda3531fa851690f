"""CLI entry point for ``python -m loanscape`` and ``spark-submit``."""

from loanscape.cli import main

if __name__ == "__main__":
    main()
