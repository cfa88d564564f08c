"""Entry point of ``python -m milepost``, and the application file for ``spark-submit``."""

from milepost.cli import main

if __name__ == "__main__":
    main()
