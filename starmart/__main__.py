"""Run with ``python -m starmart``, or pass this file to ``spark-submit``."""

import sys

from starmart.cli import main

sys.exit(main())
