"""Entry point for `python -m staylake` and `spark-submit`."""

from staylake.cli import main

if __name__ == "__main__":
    main()
