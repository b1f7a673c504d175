"""Entry point for ``python -m priceloom`` and ``spark-submit``."""

from priceloom.cli import main

raise SystemExit(main())
