"""CLI entry point for `python -m matchmart` and `spark-submit`."""

from matchmart.cli import main

raise SystemExit(main())
