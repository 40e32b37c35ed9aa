"""Entry point for `python -m classmill` and for `spark-submit`."""

from classmill.cli import main

main()
