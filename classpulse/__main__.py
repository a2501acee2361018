"""CLI entry point: python -m classpulse --help."""

from classpulse.cli import main

if __name__ == "__main__":
    main()
