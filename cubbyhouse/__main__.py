"""Entry point for ``python -m cubbyhouse`` and for ``spark-submit``."""

from cubbyhouse.cli import main

main()
