"""Entry point for `python -m stallwatch`."""

from stallwatch.cli import main

if __name__ == "__main__":
    main()
