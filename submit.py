"""Entry point for spark-submit; accepts the same arguments as ``python -m musterbook``."""

from musterbook.cli import main

if __name__ == "__main__":
    main()
