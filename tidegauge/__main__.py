"""Entry point for ``python -m tidegauge``. This file can also be passed to ``spark-submit``."""

from tidegauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
