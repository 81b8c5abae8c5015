"""Entry point for `python -m flintmill` and spark-submit."""

from flintmill.cli import main

if __name__ == "__main__":
    main()
