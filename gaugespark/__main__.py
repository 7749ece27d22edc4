"""CLI entry point: ``python -m gaugespark`` or ``spark-submit gaugespark/__main__.py``."""

from gaugespark.cli import main

main()
