"""CLI entry point. This file can also be passed to ``spark-submit``."""

from featureloom.cli import main

main()
