"""Entry point for ``python -m callcast`` and ``spark-submit``."""

from callcast.cli import main

main()
