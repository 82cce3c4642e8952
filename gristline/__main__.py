"""Entry point for `python -m gristline` and `spark-submit`."""

from gristline.cli import main

if __name__ == "__main__":
    main()
