"""Entry point for ``python -m ledgerwatch`` and for ``spark-submit``."""

from ledgerwatch.cli import main

raise SystemExit(main())
