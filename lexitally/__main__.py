"""Run a job from the command line: ``python -m lexitally --help``."""

from lexitally.cli import main

if __name__ == "__main__":
    main()
