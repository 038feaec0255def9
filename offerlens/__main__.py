"""Entry point for `python -m offerlens` and spark-submit."""

from offerlens.cli import main

main()
