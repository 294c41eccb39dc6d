"""CLI entry point for `python -m ordertide` and `spark-submit`."""

from ordertide.cli import main

main()
