"""Entry point for ``python -m pedalflow``."""

from pedalflow.cli import main

main()
