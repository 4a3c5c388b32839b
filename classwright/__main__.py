"""The command line entry point, for ``python -m classwright`` and for ``spark-submit``."""

from classwright.cli import main

if __name__ == "__main__":
    main()
