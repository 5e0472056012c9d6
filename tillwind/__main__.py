"""Entry point for `python -m tillwind` and for spark-submit."""

from tillwind.cli import main

if __name__ == "__main__":
    main()
