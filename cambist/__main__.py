"""CLI entry point for ``python -m cambist`` and ``spark-submit``."""

from cambist.cli import main

raise SystemExit(main())
