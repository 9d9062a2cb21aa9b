"""CLI entry point. Run with `python -m viewtide`, or pass this file to `spark-submit`."""

from viewtide.cli import main

main()
