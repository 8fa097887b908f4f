"""Entry point for ``python -m mailyield`` and ``spark-submit``."""

from mailyield.cli import main

main()
