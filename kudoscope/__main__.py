"""Entry point for `python -m kudoscope` and for spark-submit."""

from kudoscope.cli import main

if __name__ == "__main__":
    main()
