"""Entry point for `python -m forkcast` and for spark-submit."""

from forkcast.cli import main

if __name__ == "__main__":
    main()
