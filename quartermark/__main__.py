"""Run a job or query: ``python -m quartermark --help``."""

from quartermark.cli import main

if __name__ == "__main__":
    main()
