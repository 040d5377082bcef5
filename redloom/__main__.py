"""Entry point for ``python -m redloom`` and ``spark-submit``."""

from redloom.cli import main

raise SystemExit(main())
