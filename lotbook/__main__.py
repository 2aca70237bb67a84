"""Run a job from the command line: ``python -m lotbook --help``."""

from lotbook.cli import main

if __name__ == "__main__":
    main()
